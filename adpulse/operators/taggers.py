"""Taggers turn events into weighted user tags.

A tagger maps one event to zero or more tags of weight 1; a user's weight
for a tag is the number of times the tag was emitted over the user's events.
Seven taggers are built in and go by their names in ``TAGGERS``.  Any other one
is a :class:`Tagger`, with or without a lookup table of its own, and runs beside
them wherever a list of taggers is taken.

Each event becomes an array of *atoms*: finished tags (ad slot, channel,
device, region and app tags whose name is in the log), and kinds that still
need a lookup: ``app`` (an app ID whose log name is missing), ``kw`` (a
keyword piece to check against the stop words), ``cell`` (a grid cell to look
up in the area cache), and one kind per added tagger that has a lookup table.
The taggers run as two passes over the log, one for finished tags and one for
lookup atoms; each pass explodes its atoms once and counts them per (user,
atom) with a partial aggregate before the shuffle, so hot users and hot apps
only send one partial row per task.  The lookup atoms then meet one combined
lookup table in a single join, never the raw events.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.labels import (
    CARRIER_TAG_OTHER, CARRIER_TAGS, CLIENT_TAG_OTHER, CLIENT_TAGS, NETWORK_TAG_OTHER,
    NETWORK_TAGS, code_label,
)
from adpulse.functions.text import non_blank, utf16_length
from adpulse.operators.dictionary import latest_names, missing_app_name
from adpulse.operators.geo import cache_area_lists, in_box, with_cell, with_coordinates
from adpulse.schema import USER_KEY_COLUMNS

TAGGERS = ("ad_slot", "app", "channel", "device", "keyword", "region", "business_area")

KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 8
MISSING_APP_TAG_NAME = "null"

# Log columns the taggers read, besides the device-ID columns of the key.
TAGGER_COLUMNS = ["adspacetype", "adspacetypename", "appid", "appname", "adplatformproviderid", "client",
                  "networkmannerid", "ispid", "provincename", "cityname", "keywords", "long", "lat"]

# Built-in taggers that emit at least some finished tags (no lookup needed), and
# those that need a table.
FINISHED_TAGGERS = ("ad_slot", "app", "channel", "device", "region")
LOOKUP_TAGGERS = ("app", "keyword", "business_area")

_ATOM = "struct<kind:string,a:string>"


@dataclass(frozen=True, eq=False)
class Tagger:
    """A tagger defined outside the library.

    ``values`` gets the log columns named in ``columns``, as Column arguments in
    that order, and returns an ``array<string>`` Column; NULL elements and a NULL
    array count as nothing.  Without ``lookup`` the values are the event's tags.
    With it they are keys of that table: every row of ``lookup`` (columns ``key``
    and ``tag``, both text) whose key equals a value exactly emits its tag, and a
    value without a row emits nothing.  A key that many rows share emits them all.

        Tagger("hour", ("requestdate",), lambda t: F.array(F.concat(F.lit("H"), t.substr(12, 2))))
    """

    name: str
    columns: tuple[str, ...]
    values: Callable[..., Column]
    lookup: DataFrame = None

    def __post_init__(self):
        if self.name in (*TAGGERS, "tag", "kw", "cell"):
            raise ValueError("a built-in tagger has the name {0}".format(self.name))

    @property
    def kind(self) -> str:
        """The kind of its atoms."""
        return "tag" if self.lookup is None else self.name

    def atoms(self) -> Column:
        """An array of one atom per value."""
        found = F.filter(self.values(*[F.col(c) for c in self.columns]).cast("array<string>"), lambda v: v.isNotNull())
        return F.coalesce(F.transform(found, lambda v: _atom(self.kind, v)[1]), F.array().cast("array<" + _ATOM + ">"))


def added_taggers(taggers) -> list:
    """The taggers among ``taggers`` that are not built in."""
    added = [t for t in taggers if isinstance(t, Tagger)]
    unknown = [t for t in taggers if not isinstance(t, Tagger) and t not in TAGGERS]
    if unknown or len({t.name for t in added}) < len(added):
        raise ValueError("unknown or repeated taggers: {0}".format(unknown or [t.name for t in added]))
    return added


def columns_read(taggers=TAGGERS) -> list:
    """The log columns that ``taggers`` read, besides the device-ID columns."""
    names = dict.fromkeys(TAGGER_COLUMNS + [c for t in added_taggers(taggers) for c in t.columns])
    return [name for name in names if name not in USER_KEY_COLUMNS]


def _atom(kind: str, value: Column, when: Column = None) -> tuple:
    """``(kind, atom)``: the atom struct, NULL where ``when`` is false."""
    s = F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("a"))
    return kind, (s if when is None else F.when(when, s))


def _n(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def ad_slot_atoms() -> list:
    """Slot-type tag (LC, two-digit padded, none when negative) and slot-name tag (LN, when not blank)."""
    slot = _n("adspacetype")
    return [
        _atom("tag", F.concat(F.lit("LC"), F.format_string("%02d", slot)), slot >= 0),
        _atom("tag", F.concat(F.lit("LN"), F.col("adspacetypename")), non_blank(F.col("adspacetypename"))),
    ]


def app_atoms() -> list:
    """APP tag from the log name, or an ``app`` lookup atom when the name is NULL or one space."""
    missing = missing_app_name(F.col("appname"))
    return [
        _atom("tag", F.concat(F.lit("APP"), F.col("appname")), ~missing),
        _atom("app", F.col("appid"), missing),
    ]


def channel_atoms() -> list:
    """CN tag of the ad platform provider (NULL counts as 0)."""
    return [_atom("tag", F.concat(F.lit("CN"), _n("adplatformproviderid").cast("string")))]


def device_atoms() -> list:
    """Operating-system, network and carrier tags: always three per event."""
    return [
        _atom("tag", code_label(_n("client"), CLIENT_TAGS, CLIENT_TAG_OTHER)),
        _atom("tag", code_label(_n("networkmannerid"), NETWORK_TAGS, NETWORK_TAG_OTHER)),
        _atom("tag", code_label(_n("ispid"), CARRIER_TAGS, CARRIER_TAG_OTHER)),
    ]


def region_atoms() -> list:
    """ZP tag of the province and ZC tag of the city, verbatim (NULL as "null")."""
    return [
        _atom("tag", F.concat(F.lit("ZP"), F.coalesce(F.col("provincename"), F.lit("null")))),
        _atom("tag", F.concat(F.lit("ZC"), F.coalesce(F.col("cityname"), F.lit("null")))),
    ]


def keyword_atoms() -> Column:
    """An array: one ``kw`` atom per keyword piece of acceptable length."""
    pieces = F.filter(
        F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1),
        lambda p: utf16_length(p).between(KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH),
    )
    return F.transform(pieces, lambda p: _atom("kw", p)[1])


def cell_atoms() -> list:
    """Needs the ``geohash`` column of :func:`with_located_cell`."""
    return [_atom("cell", F.col("geohash"), F.col("geohash").isNotNull())]


def with_located_cell(events: DataFrame) -> DataFrame:
    """Adds coordinates and ``geohash``, NULL for events outside the box."""
    return with_cell(with_coordinates(events), where=in_box())


def event_atoms(taggers=TAGGERS, finished: bool = None) -> Column:
    """The array of atoms one event emits for the chosen taggers: only finished
    tags, only lookup atoms (``finished=False``), or all of them (None)."""
    def wanted(kind):
        return finished is None or finished == (kind == "tag")

    makers = {"ad_slot": ad_slot_atoms, "app": app_atoms, "channel": channel_atoms,
              "device": device_atoms, "region": region_atoms, "business_area": cell_atoms}
    added = added_taggers(taggers)
    chosen = [atom for name, make in makers.items() if name in taggers for kind, atom in make() if wanted(kind)]
    arrays = [F.array(*chosen).cast("array<" + _ATOM + ">")]
    if "keyword" in taggers and wanted("kw"):
        arrays.append(keyword_atoms())
    arrays += [tagger.atoms() for tagger in added if wanted(tagger.kind)]
    combined = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    return F.filter(combined, lambda x: x.isNotNull())


def atom_rows(keyed_events: DataFrame, taggers=TAGGERS, finished: bool = None) -> DataFrame:
    """``(user_key, kind, a)``: one row per atom of every event."""
    located = "business_area" in taggers and not finished
    events = with_located_cell(keyed_events) if located else keyed_events
    return events.select("user_key", F.explode(event_atoms(taggers, finished)).alias("atom")) \
        .select("user_key", "atom.kind", "atom.a")


def atom_counts(keyed_events: DataFrame, taggers=TAGGERS, finished: bool = None) -> DataFrame:
    """``(user_key, kind, a, n)``: how often each user emitted each atom,
    counted map-side before the shuffle."""
    return atom_rows(keyed_events, taggers, finished).groupBy("user_key", "kind", "a").agg(F.count(F.lit(1)).alias("n"))


def lookup_table(apps: DataFrame = None, stop_words: DataFrame = None, cache: DataFrame = None,
                 added=()) -> DataFrame:
    """One table answering every lookup atom, keyed by ``(kind, a)``: the
    newest dictionary name of each app ID, a marker for each stop word, one row
    per name occurrence of each cache entry, and the rows of the ``added``
    taggers' own tables."""
    parts = []
    if apps is not None:
        parts.append(latest_names(apps).select(
            F.lit("app").alias("kind"), F.col("appid").alias("a"), F.col("appname").alias("value")))
    if stop_words is not None:
        parts.append(stop_words.select(
            F.lit("kw").alias("kind"), F.col("word").alias("a"), F.lit(None).cast("string").alias("value")
        ).distinct())
    if cache is not None:
        parts.append(cache_area_lists(cache).select(
            F.lit("cell").alias("kind"), F.col("geohash").alias("a"), F.explode("names").alias("value")))
    parts += [tagger.lookup.select(F.lit(tagger.kind).alias("kind"), F.col("key").cast("string").alias("a"),
                                   F.col("tag").cast("string").alias("value"))
              for tagger in added if tagger.lookup is not None]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table.withColumn("_hit", F.lit(True))


def resolved_tag() -> Column:
    """The tag of a lookup atom after its left join with the lookup table, NULL
    where it gives none."""
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return (F.when(F.col("kind") == "app",
                   F.concat(F.lit("APP"), F.coalesce(F.col("value"), F.lit(MISSING_APP_TAG_NAME))))
            .when(F.col("kind") == "kw", F.when(~hit, F.concat(F.lit("K"), F.col("a"))))
            # Cells and the kinds of added taggers: the table's value is the tag.
            .when(F.col("kind") != "tag", F.col("value")))


def resolve_atoms(atoms: DataFrame, lookups: DataFrame, key_cols=("user_key",), count_col: str = "n") -> DataFrame:
    """Turns lookup atoms into ``(*key_cols, tag, weight)`` rows with one
    left join: ``app`` atoms take the dictionary name (APPnull without one),
    ``kw`` atoms survive only when they match no stop word, and all others
    emit one tag per row they match."""
    joined = atoms.join(lookups, ["kind", "a"], "left")
    return joined.select(*key_cols, resolved_tag().alias("tag"), F.col(count_col).alias("weight")).where(
        F.col("tag").isNotNull())


def merge_weights(tags: DataFrame, keys=("user_key", "tag")) -> DataFrame:
    """Sums the weights of equal (user, tag) pairs."""
    return tags.groupBy(*keys).agg(F.sum("weight").cast("long").alias("weight"))


def apply_taggers(keyed_events: DataFrame, taggers=TAGGERS, apps: DataFrame = None,
                  stop_words: DataFrame = None, cache: DataFrame = None, by_user: bool = False) -> DataFrame:
    """Runs the chosen taggers and returns merged ``(user_key, tag, weight)``.

    ``taggers`` holds names of built-in taggers and :class:`Tagger` objects.
    Built-in taggers that need a lookup table require it: ``app`` the parsed app
    dictionary, ``keyword`` the stop words, ``business_area`` the area cache.
    Finished tags and lookup atoms are two passes; only the second meets the
    (combined) lookup table.  With ``by_user`` the merged rows come out
    hash-partitioned by ``user_key`` alone, so a later per-user step (profile
    encoding) needs no second shuffle.
    """
    needs = {"app": apps, "keyword": stop_words, "business_area": cache}
    for name, table in needs.items():
        if name in taggers and table is None:
            raise ValueError("tagger {0} needs its lookup table".format(name))
    added = added_taggers(taggers)
    passes = []
    if any(name in FINISHED_TAGGERS for name in taggers) or any(t.kind == "tag" for t in added):
        # The merge below counts them map-side, unless rows are dealt out by user before.
        counted = (atom_counts(keyed_events, taggers, finished=True) if by_user
                   else atom_rows(keyed_events, taggers, finished=True).withColumn("n", F.lit(1).cast("long")))
        passes.append(counted.select("user_key", F.col("a").alias("tag"), F.col("n").alias("weight")))
    if any(name in LOOKUP_TAGGERS for name in taggers) or any(t.kind != "tag" for t in added):
        lookups = lookup_table(*[table if name in taggers else None for name, table in needs.items()], added)
        passes.append(resolve_atoms(atom_counts(keyed_events, taggers, finished=False), lookups))
    tags = passes[0] if len(passes) == 1 else passes[0].unionByName(passes[1])
    if by_user:
        tags = tags.repartition("user_key")
    return merge_weights(tags)
