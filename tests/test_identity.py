"""Identity groups against a union-find over the same links."""

import hashlib

import pytest

from adpulse.plans import identity
from adpulse.plans.profiles import user_tag_weights
from adpulse.schema import USER_KEY_COLUMNS

import re

_SPACE = re.compile("[\t\n\x0b\x0c\r\x1c-\x1f \u1680\u2000-\u2006\u2008-\u200a\u2028\u2029\u205f\u3000]")


def _non_blank(v):
    return v is not None and bool(_SPACE.sub("", v))


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in rows:
        for i in ids:
            parent.setdefault(i, i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def _expected(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/ad_events.parquet").select(*USER_KEY_COLUMNS).collect()
    return _union_find([[v for v in r if _non_blank(v)] for r in rows if any(_non_blank(v) for v in r)])


def test_components_match_union_find(spark, sf_dir, data_root):
    for d in (sf_dir, data_root + "/odd"):
        got = {r.id_value: r.component for r in identity.device_id_components(spark, d).collect()}
        assert got == _expected(spark, d)


def test_chain_links_across_events(spark, scratch):
    # Made-up IDs forming one chain over three events and one lone ID.
    rows = [("c", "b"), ("b", "a"), ("a", "z"), ("q", None)]
    df = spark.createDataFrame(rows, "imei string, mac string")
    for c in USER_KEY_COLUMNS[2:]:
        from pyspark.sql import functions as F
        df = df.withColumn(c, F.lit(None).cast("string"))
    from adpulse.operators.components import connected_components, id_graph
    nodes, edges = id_graph(df)
    got = {r.id_value: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "z": "a", "q": "q"}


def test_rounds_carry_only_links_between_centres(spark):
    """Made-up links: plain stars need no rounds, and a shared leaf leaves one link."""
    from adpulse.operators.components import _hang, connected_components
    links = [("a", "p"), ("a", "q"), ("b", "r"), ("c", "r"), ("c", "s"), ("d", "e"), ("e", "f")]
    edges = spark.createDataFrame(links, "u string, v string")
    parents, core = _hang(edges)
    assert {tuple(r) for r in parents.collect()} == {
        ("p", "a"), ("q", "a"), ("r", "b"), ("s", "c"), ("e", "d"), ("f", "e")}
    assert sorted(tuple(r) for r in core.collect()) == [("b", "c"), ("d", "e")]
    nodes = spark.createDataFrame([(x,) for x in "abcdefpqrsz"], "id string")
    got = {r.id_value: r.component for r in connected_components(nodes, edges).collect()}
    assert got == dict(zip("abcdefpqrsz", "abbdddaabbz"))


def test_merged_profiles_keep_total_weight(spark, sf_dir):
    merged = identity.merged_component_profiles(spark, sf_dir)
    comp = _expected(spark, sf_dir)
    want = {}
    for r in user_tag_weights(spark, sf_dir).collect():
        key = (comp[r.user_key], r.tag)
        want[key] = want.get(key, 0) + r.weight
    assert {(r.component, r.tag): r.weight for r in merged.collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hashed_keys_resolve_to_plain_ids(spark, data_root, folder):
    """Against a dictionary of all hashes in plain Python."""
    d = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{d}/ad_events.parquet").select(*USER_KEY_COLUMNS).collect()
    plain = {}
    for column in identity.PLAIN_ID_COLUMNS:
        for value in {r[column] for r in rows if _non_blank(r[column])}:
            for algorithm in ("md5", "sha1"):
                plain[column + algorithm, hashlib.new(algorithm, value.encode()).hexdigest()] = value
    want = {}
    for r in rows:
        source = next((c for c in USER_KEY_COLUMNS if _non_blank(r[c])), None)
        if source:
            found = plain.get((source, r[source].lower()))
            events, recovered = want.get(found or r[source], (0, 0))
            want[found or r[source]] = (events + 1, recovered + (found is not None))
    got = {r.resolved_key: (r.events, r.recovered) for r in identity.hashed_id_resolution(spark, d).collect()}
    assert got == want and sum(recovered for _, recovered in got.values()) > 0
