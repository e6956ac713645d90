"""Named stage tables, of which the latest complete version counts.

Each write makes a new Parquet folder under the stage's name, so results that were
returned earlier stay readable.  A version is complete once the job commit has written
its ``_SUCCESS`` marker; one that was interrupted half way is never read.  A store deletes on
request what it has itself replaced, and nothing else: versions of earlier runs stay until
their folder is cleared.  Paths may be on any Hadoop-compatible file system.

Stages that later steps join on one key are stored in buckets of that key, so these joins
move no rows.  The key and the number of buckets are part of a version's name: any session
can read it as a bucketed table.  The web table is left as it is, because many products may
name one SKU, and Spark splits a frequent key only in rows that it shuffles itself.
"""

from __future__ import annotations

import hashlib
import re
import time

from pyspark.sql import DataFrame, SparkSession

from cellarsync.functions.text import column_ref, sql_literal


BUCKET_KEYS = {"erp_clean": "product_id", "links_clean": "product_id"}


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions under ``path``, oldest first."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    marks = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return sorted(str(m.getPath().getParent()) for m in marks or [])


def _bucketed(path: str) -> tuple[str, str, int] | None:
    """Table name, key and number of buckets of a bucketed version."""
    found = re.search(r"(version-\d+)-by-(.+)-(\d+)$", path)
    if not found:
        return None
    return "stage_" + hashlib.sha256(found[0].encode()).hexdigest()[:16], found[2], int(found[3])


class StageStore:
    """Stage tables of one run under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def is_complete(self, name: str) -> bool:
        return bool(_complete_versions(self.spark, self.path(name)))

    def new_version(self, name: str) -> str:
        """The path of a new version of ``name``, for the caller to fill."""
        key, buckets = BUCKET_KEYS.get(name), self.spark.conf.get("spark.sql.shuffle.partitions", "200")
        path = f"{self.path(name)}/version-{time.time_ns():020d}" + (f"-by-{key}-{buckets}" if key else "")
        self._written.setdefault(name, []).append(path)
        return path

    def drop_superseded(self) -> None:
        """Delete the versions that this store made and has since replaced; tables read from them are lost."""
        sc = self.spark.sparkContext
        for paths in self._written.values():
            while len(paths) > 1:
                if found := _bucketed(paths[0]):
                    self.spark.sql(f"DROP TABLE IF EXISTS {found[0]}")
                old = sc._jvm.org.apache.hadoop.fs.Path(paths.pop(0))
                old.getFileSystem(sc._jsc.hadoopConfiguration()).delete(old, True)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the latest version of stage ``name`` and read it back."""
        self.spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        path = self.new_version(name)
        if name in BUCKET_KEYS:
            table, key, buckets = _bucketed(path)
            df.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
        else:
            df.write.parquet(path)
        return self._read_version(path)

    def _read_version(self, path: str) -> DataFrame:
        rows = self.spark.read.parquet(path)
        if not (found := _bucketed(path)):
            return rows
        table, key, buckets = found
        if not self.spark.catalog.tableExists(table):  # written by another session
            columns = ", ".join(f"{column_ref(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({column_ref(key)}) "
                           f"SORTED BY ({column_ref(key)}) INTO {buckets} BUCKETS LOCATION {sql_literal(path)}")
        return self.spark.table(table)

    def read(self, name: str) -> DataFrame:
        return self._read_version(_complete_versions(self.spark, self.path(name))[-1])

    def reuse_or_build(self, name: str, build, resume: bool = True) -> DataFrame:
        """Reuse a complete stage when resuming, else build and write it."""
        if resume and self.is_complete(name):
            return self.read(name)
        return self.write(build(), name)
