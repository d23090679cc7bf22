"""Shared pieces of the DuckDB reference SQL that states what the jobs
return.  Tests run the statements over views named after the tables."""

from adpulse.schema import USER_KEY_COLUMNS

# Java white space as an RE2 class: ASCII controls 9-13 and 28-31, space, and
# the Unicode space separators except U+00A0, U+2007 and U+202F.
JAVA_SPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}"
)


def non_blank_sql(c: str) -> str:
    """DuckDB test that ``c`` holds a character that is not Java white space."""
    return f"coalesce(regexp_matches({c}, '[^{JAVA_SPACE_CLASS}]'), false)"


USER_KEY_SQL = "coalesce(" + ", ".join(
    f"CASE WHEN {non_blank_sql(c)} THEN {c} END" for c in USER_KEY_COLUMNS
) + ")"

KEYED_EVENTS_SQL = f"""
SELECT * FROM (SELECT *, {USER_KEY_SQL} AS user_key FROM ad_events) WHERE user_key IS NOT NULL"""


def java_double_sql(c: str) -> str:
    """Lenient double: Java syntax after trimming controls, else 0."""
    t = f"regexp_replace(regexp_replace({c}, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '')"
    pattern = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)$"
    return (f"coalesce(CASE WHEN regexp_matches({t}, '{pattern}') "
            f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END, 0.0)")


def _cell_index_sql(v: str, lo: float, span: float, bits: int) -> str:
    cells = 1 << bits
    width = span / cells
    g = f"CAST(least(greatest(floor(({v} - ({lo})) / {span} * {cells}), 0), {cells - 1}) AS BIGINT)"
    return (f"({g} - CASE WHEN {v} < {lo} + {g} * {width} THEN 1 ELSE 0 END"
            f" + CASE WHEN {g} < {cells - 1} AND {v} >= {lo} + ({g} + 1) * {width} THEN 1 ELSE 0 END)")


def geohash_sql(lat: str, lon: str, precision: int = 6) -> str:
    """DuckDB expressions of the interleaved geohash integer and its text."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    x = _cell_index_sql(lon, -180.0, 360.0, lon_bits)
    y = _cell_index_sql(lat, -90.0, 180.0, lat_bits)
    terms = []
    for pos in range(total):
        src, k = (x, lon_bits - 1 - pos // 2) if pos % 2 == 0 else (y, lat_bits - 1 - pos // 2)
        terms.append(f"(((({src}) >> {k}) & 1) << {total - 1 - pos})")
    z = "(" + " | ".join(terms) + ")"
    chars = [f"substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((z) >> {5 * (precision - 1 - i)}) & 31) + 1 AS INTEGER), 1)"
             for i in range(precision)]
    return z, " || ".join(chars)


_Z, _GH = geohash_sql("latitude", "longitude")


def located_sql(source: str = "ad_events") -> str:
    """Rows of ``source`` inside the box, with coordinates and their cell."""
    return f"""
SELECT * EXCLUDE (z), {_GH} AS geohash FROM (
  SELECT *, {_Z} AS z FROM (
    SELECT *, {java_double_sql('long')} AS longitude, {java_double_sql('lat')} AS latitude FROM {source})
  WHERE longitude BETWEEN 73 AND 135 AND latitude BETWEEN 3 AND 54)"""


LOCATED_EVENTS_SQL = located_sql("ad_events")

# Area-cache names per cell: comma-separated pieces that are not blank.
CACHE_NAMES_SQL = f"""
SELECT geohash, name FROM (SELECT geohash, unnest(string_split(areas, ',')) AS name FROM area_cache)
WHERE {non_blank_sql('name')}"""

DICTIONARY_SQL = """
SELECT fields[5] AS appid, fields[2] AS appname, line_no AS seq FROM (
  SELECT line_no,
    CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '\\t+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, '\\t+$', ''), chr(9)) END AS fields
  FROM app_dictionary_lines)
WHERE len(fields) >= 5"""

LATEST_NAMES_SQL = f"SELECT appid, arg_max(appname, seq) AS appname FROM ({DICTIONARY_SQL}) GROUP BY appid"

# UTF-16 length: code points plus one for each character beyond U+FFFF.
def utf16_length_sql(c: str) -> str:
    """DuckDB length of ``c`` in UTF-16 code units."""
    return f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
