"""Stored reverse-geocoding answers: classifying and reading them.

List elements are parsed as raw JSON text, one element at a time, so a
stray number or nested list among objects never nulls its whole list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import non_blank, split_drop_trailing

OUTCOMES = ("unparsable", "failed", "empty", "usable")

_OBJECT = "map<string,string>"
_LIST = "array<string>"


def _object(text: Column) -> Column:
    """The JSON object in ``text`` as a map of raw values, NULL otherwise."""
    return F.from_json(text, _OBJECT)


def _whole_object(text: Column) -> Column:
    """The same, if ``text`` is one JSON object and nothing else.

    The parser ignores what follows a finished value, so the text is read as part
    of a list.  A text that closes the list itself gives lists of the same length
    with and without a further element.
    """
    def length(*after):
        listed = F.concat(F.lit("["), text, *[F.lit(a) for a in after], F.lit("]"))
        return F.size(F.from_json(listed, _LIST, {"allowSingleQuotes": "false"}))

    return F.when(F.ltrim(text).startswith("{") & (length() == 1) & (length(",0") == 2), _object(text))


def _is(kind: str, text: Column, path: str) -> Column:
    """Whether the value at ``path`` has the JSON type ``kind``.  A map of raw
    values can't tell an object from a string that holds JSON text.  Unknown,
    as in objects that repeat a key, counts as yes."""
    value = F.try_variant_get(F.try_parse_json(text), path, "variant")
    return F.coalesce(F.schema_of_variant(value).startswith(kind), F.lit(True))


# A JSON string whose content may itself look like an object.  Only text with a
# match needs the slower test of value types.
_QUOTED_OBJECT = r'"\s*[{\\]'


def _is_object(text: Column, value: Column) -> Column:
    """``value`` where ``text`` quotes something like an object, else true."""
    return F.when(text.rlike(_QUOTED_OBJECT), value).otherwise(True)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Adds ``outcome`` and ``regeocode`` (the answer's object as a map).

    unparsable: the body is not one JSON object; failed: status missing, not
    numeric or zero; empty: regeocode missing, not an object or without
    keys; usable otherwise.
    """
    top = F.col("_top")
    status = top.getItem("status").try_cast("double")
    rg = F.col("regeocode")
    with_parts = responses.withColumn("_top", _whole_object(F.col("body"))) \
        .withColumn("regeocode", F.when(
            _is_object(F.col("body"), _is("OBJECT", F.col("body"), "$.regeocode")), _object(top.getItem("regeocode"))))
    return with_parts.withColumn(
        "outcome",
        F.when(top.isNull(), F.lit("unparsable"))
        .when(status.isNull() | (status == 0), F.lit("failed"))
        .when(rg.isNull() | (F.size(rg) == 0), F.lit("empty"))
        .otherwise(F.lit("usable")),
    ).drop("_top")


def _exploded(rows: DataFrame, items: Column, name: str, keep=()) -> DataFrame:
    """One row per non-NULL item, with the columns of ``keep``.

    A filter on the generated column can't move below the generator, as one on
    the parsed values could.  There it would parse every text again.
    """
    return rows.select(*keep, F.explode_outer(items).alias(name)).where(F.col(name).isNotNull())


def usable_responses(responses: DataFrame) -> DataFrame:
    """Only the answers classed usable, with their ``regeocode`` map."""
    classified = classify_responses(responses)
    usable = F.when(F.col("outcome") == "usable", F.array("regeocode"))
    keep = [c for c in classified.columns if c not in ("outcome", "regeocode")]
    return _exploded(classified.withColumn("_usable", usable), F.col("_usable"), "regeocode", keep)


def _objects(list_text: Column) -> Column:
    """Elements of a JSON list that are objects, each as ``text`` and ``map``."""
    texts = F.coalesce(F.from_json(list_text, _LIST), F.array().cast(_LIST))
    kinds = F.try_parse_json(list_text).try_cast("array<variant>")
    elems = F.transform(texts, lambda text, at: F.struct(
        text.alias("text"),
        F.when(_is_object(list_text, F.coalesce(F.schema_of_variant(F.get(kinds, at)).startswith("OBJECT"), F.lit(True))),
               _object(text)).alias("map")))
    return F.filter(elems, lambda e: e["map"].isNotNull())


def extract_business_areas(usable: DataFrame) -> DataFrame:
    """Adds ``areas``: names of the ``addressComponent.businessAreas``
    objects whose name is non-blank text, in list order, repeats kept."""
    component = _object(F.col("regeocode").getItem("addressComponent"))
    names = F.transform(_objects(component.getItem("businessAreas")),
                        lambda e: F.when(_is("STRING", e["text"], "$.name"), e["map"].getItem("name")))
    return usable.withColumn("areas", F.filter(names, lambda n: non_blank(n)))


def poi_objects(usable: DataFrame) -> DataFrame:
    """One row per POI object of ``regeocode.pois`` as ``poi`` (a map)."""
    objects = F.transform(_objects(F.col("regeocode").getItem("pois")), lambda e: e["map"])
    return _exploded(usable, objects, "poi", ["response_id"])


def explode_poi_areas(usable: DataFrame) -> DataFrame:
    """``business_area`` per POI: its raw text, ``[]`` for an empty list,
    NULL when the key is missing."""
    return poi_objects(usable).select(F.col("poi").getItem("businessarea").alias("business_area"))


def explode_poi_types(usable: DataFrame) -> DataFrame:
    """``poi_type`` per piece of each POI's ``type``, split at ``;`` with
    trailing empty pieces dropped; POIs without a type give nothing."""
    return _exploded(poi_objects(usable), split_drop_trailing(F.col("poi").getItem("type"), ";"), "poi_type")
