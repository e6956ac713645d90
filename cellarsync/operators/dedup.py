"""One row per key.

Both operators are a ``row_number() == 1`` filter over a window partitioned by
the key.  Spark plans this with a partial ``WindowGroupLimit`` before the
shuffle, so every map task forwards at most one row per key: a key that holds
a third of all rows is reduced where it sits instead of landing whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarsync.sources.extracts import SOURCE_ORDER

_RN = "_rank_in_key"


def keep_first(df: DataFrame, keys: list[str], order: list[Column | str] | None = None) -> DataFrame:
    """Keep the first row of each key in ``order`` (source order by default).

    Null keys form one group, as in a pandas ``drop_duplicates``.
    """
    order = order if order is not None else [F.col(c).asc() for c in SOURCE_ORDER]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def published_first(status: Column, sales: Column) -> list[Column]:
    """Survivor order for web posts: published, then most sales, then source order."""
    return [
        F.when(status == "publish", 0).otherwise(1).asc(),
        sales.desc_nulls_last(),
        F.col("source_file").asc(),
        F.col("source_row").asc(),
    ]
