"""Upsert tables maintained from streaming aggregations.

Each micro-batch of a streaming aggregation in ``update`` mode carries the
keys whose best row changed, with their new best row.  ``foreachBatch``
writes that batch under ``changes/batch=<id>`` in overwrite mode, so a batch
replayed after a restart replaces its own earlier attempt instead of adding
rows twice.

Reading merges on read: per key, the best row over the latest snapshot and
the change batches written after it (the streaming state only ever improves a
key's row).  Compaction writes a new snapshot ``snapshot/upto=<id>`` that
folds in every batch up to ``id``; it is used only once its job commit marker
exists, and later reads skip the folded batches by partition pruning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _child_dirs(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, bool]]:
    """(number, complete) for each child folder named ``<prefix><number>`` of ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[len(prefix):]), done))
    return out


class UpsertTable:
    """A keyed table at ``path`` kept as change batches plus versioned snapshots."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType | None = None,
                 best: str = "best", reduce: Callable[[Column], Column] = F.min):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.best = best
        self.reduce = reduce

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id:010d}")

    def batches(self) -> list[int]:
        return sorted(n for n, done in _child_dirs(self.spark, f"{self.path}/changes", "batch=") if done)

    def snapshot(self) -> int | None:
        done = [n for n, ok in _child_dirs(self.spark, f"{self.path}/snapshot", "upto=") if ok]
        return max(done) if done else None

    def read(self) -> DataFrame:
        cols = self.keys + [self.best]
        parts = []
        upto = self.snapshot()
        if upto is not None:
            parts.append(self.spark.read.parquet(f"{self.path}/snapshot/upto={upto:010d}").select(*cols))
        newer = [b for b in self.batches() if upto is None or b > upto]
        if newer:
            changes = self.spark.read.option("basePath", f"{self.path}/changes").parquet(
                f"{self.path}/changes/batch=*")
            if upto is not None:
                changes = changes.filter(F.col("batch") > upto)
            parts.append(changes.select(*cols))
        if not parts:
            if self.schema is None:
                raise ValueError(f"upsert table {self.path} has no data and no declared schema")
            return self.spark.createDataFrame([], self.schema).select(*cols)
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return merged.groupBy(*self.keys).agg(self.reduce(self.best).alias(self.best))

    def compact(self) -> None:
        """Fold every committed change batch into a new snapshot."""
        batches = self.batches()
        if batches and (self.snapshot() or -1) < batches[-1]:
            self.read().write.mode("overwrite").parquet(f"{self.path}/snapshot/upto={batches[-1]:010d}")


def run_upsert_stream(aggregated: DataFrame, table: UpsertTable, checkpoint: str,
                      compact_after: int = 16) -> None:
    """Drive ``aggregated`` (a streaming aggregation) into ``table`` until the landed files are consumed.

    The table is compacted once ``compact_after`` change batches accumulated
    since its last snapshot.
    """
    if table.schema is None:
        table.schema = aggregated.schema
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    upto = table.snapshot()
    if len([b for b in table.batches() if upto is None or b > upto]) >= compact_after:
        table.compact()
