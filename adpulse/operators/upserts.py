"""Keyed upserts expressed as one full outer join.

Both sides are read once.  Updates that are already dealt out by key, such as
freshly built profiles, aren't shuffled again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(base: DataFrame, updates: DataFrame, keys: list) -> DataFrame:
    """``base`` with every row whose key appears in ``updates`` replaced by
    the update's row; new keys are added.  Columns follow ``base``.  Keys are
    unique on either side and never NULL."""
    old = base.select(*keys, F.struct(*base.columns).alias("_old"))
    new = updates.select(*keys, F.struct(*base.columns).alias("_new"))
    return old.join(new, keys, "full_outer").select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")
