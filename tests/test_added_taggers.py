"""Taggers written outside the library run wherever the built-in ones do."""

import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators.identity import with_user_key
from adpulse.operators.taggers import Tagger, apply_taggers
from examples import app_categories
from tests.oracle import assert_same, duck, rows_of
from tests.test_edge_cases import events


def hour_tagger():
    """A tagger without a table: the hour of the request."""
    return Tagger("hour", ("requestdate",), lambda t: F.array(F.concat(F.lit("H"), t.substr(12, 2))))


def _size_tagger(spark):
    """A tagger with a table in which one key has two tags and another none."""
    sizes = spark.createDataFrame([("1", "small"), ("1", "tiny"), ("2", "big"), (None, "never")], "key string, tag string")
    return Tagger("size", ("pw", "ph"), lambda w, h: F.array(w.cast("string"), h.cast("string")), sizes)


def test_added_taggers_with_and_without_a_table(spark):
    log = events(spark, [{"imei": "u", "requestdate": "2026-11-01 10:00:00", "pw": 1, "ph": 2},
                         {"imei": "u", "requestdate": "2026-11-01 10:30:00", "pw": 1, "ph": 9},
                         {"imei": "v", "requestdate": None, "pw": None, "ph": None}])
    both = apply_taggers(with_user_key(log), (hour_tagger(), _size_tagger(spark)))
    assert rows_of(both) == [("u", "H10", 2), ("u", "big", 1), ("u", "small", 2), ("u", "tiny", 2)]
    with_built_in = apply_taggers(with_user_key(log), ("channel", hour_tagger()))
    assert rows_of(with_built_in) == [("u", "CN0", 2), ("u", "H10", 2), ("v", "CN0", 1)]


def test_names_must_be_known_and_free(spark):
    log = with_user_key(events(spark, [{"imei": "u"}]))
    for taggers in (("adslot",), (hour_tagger(), hour_tagger())):
        with pytest.raises(ValueError):
            apply_taggers(log, taggers)
    with pytest.raises(ValueError):
        Tagger("device", ("client",), F.array)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_app_categories_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(app_categories.custom_tagger_weights(spark, d), duck(d), app_categories.CUSTOM_TAGGER_WEIGHTS_SQL)
