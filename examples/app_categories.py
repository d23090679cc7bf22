"""A tagger of one's own: what kind of app a user's ads were shown in.

The app dictionary lists a category beside each app's name.  Run it with stored
profiles by naming it on the command line:

    python -m adpulse profiles ... --tagger examples.app_categories.stored_tagger
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import non_blank
from adpulse.operators.dictionary import MIN_FIELDS, with_dictionary_fields
from adpulse.operators.taggers import TAGGERS, Tagger
from adpulse.plans.profiles import USER_TAG_WEIGHTS_SQL, tags_of
from adpulse.plans.sql_fragments import KEYED_EVENTS_SQL, non_blank_sql
from adpulse.sources.tables import read_table

CATEGORY_FIELD = 3
APP_ID_FIELD = 4


def category_tagger(dictionary_lines: DataFrame) -> Tagger:
    """``CA`` and the category of the event's app, from the app's newest
    dictionary line; nothing for unknown apps and blank categories."""
    fields = F.col("fields")
    categories = (with_dictionary_fields(dictionary_lines).where(F.size("fields") >= MIN_FIELDS)
                  .groupBy(F.get(fields, APP_ID_FIELD).alias("key"))
                  .agg(F.max_by(F.get(fields, CATEGORY_FIELD), "line_no").alias("category"))
                  .where(non_blank(F.col("category"))))
    return Tagger("app_category", ("appid",), F.array,
                  categories.select("key", F.concat(F.lit("CA"), "category").alias("tag")))


def stored_tagger(spark: SparkSession) -> Tagger:
    """The same over the dictionary table that ``APP_DICTIONARY`` names."""
    return category_tagger(spark.read.parquet(os.environ["APP_DICTIONARY"]))


def custom_tagger_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's tag weights from the built-in taggers and this one."""
    tagger = category_tagger(read_table(spark, data_dir, "app_dictionary_lines"))
    return tags_of(spark, data_dir, (*TAGGERS, tagger))


CUSTOM_TAGGER_WEIGHTS_SQL = f"""
WITH lines AS (SELECT line_no, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS fields FROM app_dictionary_lines),
apps AS (SELECT fields[5] AS appid, arg_max(fields[4], line_no) AS category FROM lines WHERE len(fields) >= 5 GROUP BY ALL)
SELECT * FROM ({USER_TAG_WEIGHTS_SQL}) UNION ALL
SELECT user_key, 'CA' || category AS tag, count(*) AS weight
FROM ({KEYED_EVENTS_SQL}) JOIN apps USING (appid) WHERE {non_blank_sql('category')} GROUP BY ALL"""
