"""Keyed tables that grow by layers, so that a small change needs no rewrite.

Each write adds a folder with the new rows of the keys that changed; a key that is gone
keeps a row without content.  Readers take a key's row from the latest layer that has one.
A layer is read only once its job commit marker exists, and a write that is repeated
replaces its own earlier attempt.  Readers can look at a table as it was before any layer,
which makes a merge that was interrupted safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

GONE = "_gone"
_NUMBER = "_layer"


class LayeredTable:
    """A table at ``path`` with one row for each value of ``keys``; its layers are numbered from 0."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys
        self.schema = StructType([f for f in schema.fields if f.name != GONE]).add(GONE, "boolean")

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}-{number:012d}"

    def _complete(self, kind: str) -> list[int]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}-*/_SUCCESS")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(int(f.getPath().getParent().getName().rpartition("-")[2]) for f in found or [])

    def has(self, layer: int) -> bool:
        return layer in self._complete("layer")

    def next_layer(self) -> int:
        """The number after the last complete layer."""
        return max(self._complete("layer"), default=-1) + 1

    def write(self, rows: DataFrame, layer: int) -> DataFrame:
        """Add changed rows as a layer and return them as written; rows may say that their key is ``_gone``."""
        if GONE not in rows.columns:
            rows = rows.withColumn(GONE, F.lit(False))
        rows.select(self.schema.names).write.mode("overwrite").parquet(self._folder("layer", layer))
        return self.layer(layer)

    def layer(self, layer: int) -> DataFrame:
        """The rows that one layer changed."""
        return self.spark.read.schema(self.schema).parquet(self._folder("layer", layer))

    def read(self, before: int | None = None) -> DataFrame:
        """The table's rows, by all layers or by those before a number.

        Changes since the last compaction are resolved first.  Only their keys are taken out of
        the compacted rows, which Spark does without moving these while the changes are few.
        """
        bases = [n for n in self._complete("base") if before is None or n < before]
        base = max(bases, default=-1)
        changes = [n for n in self._complete("layer") if n > base and (before is None or n < before)]
        columns = [c for c in self.schema.names if c != GONE]
        if not changes and not bases:
            return self.spark.createDataFrame([], self.schema).select(columns)
        old = self.spark.read.schema(self.schema).parquet(self._folder("base", base)) if bases else None
        if not changes:
            return old.select(columns)
        new = self.layer(changes[0])
        if len(changes) > 1:
            parts = [self.layer(n).withColumn(_NUMBER, F.lit(n)) for n in changes]
            union = parts[0]
            for part in parts[1:]:
                union = union.unionByName(part)
            latest = Window.partitionBy(*self.keys).orderBy(F.desc(_NUMBER))
            new = union.withColumn(_NUMBER, F.row_number().over(latest)).where(f"{_NUMBER} = 1").drop(_NUMBER)
        kept = new.where(f"NOT {GONE}").select(columns)
        return kept if old is None else old.join(new.select(self.keys), self.keys, "left_anti").select(columns).unionByName(kept)

    def compact(self, after: int = 16) -> None:
        """Write all rows anew once ``after`` layers have come since the last time."""
        base = max(self._complete("base"), default=-1)
        newer = [n for n in self._complete("layer") if n > base]
        if len(newer) >= after:
            rows = self.read().withColumn(GONE, F.lit(False))
            rows.write.mode("overwrite").parquet(self._folder("base", newer[-1]))
