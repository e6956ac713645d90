"""Where a job keeps what it knows about files that it has read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cellarsync.sources.files import file_versions
from cellarsync.sources.stages import StageStore


def state_folder(spark: SparkSession, root: str, inputs: list[DataFrame]) -> str:
    """A folder under ``root`` for state about ``inputs``.

    It stays the same while files are only added.  Once a file that was there before has been
    changed or removed, what was learned from it no longer holds, and a new folder begins.
    """
    store, files = StageStore(spark, root), sorted({f for df in inputs for f in file_versions(df)})
    before = store.read("_files") if store.is_complete("_files") else None
    state, known = before.select("state", "files").first() if before else (None, [])
    if state is None or not set(known) <= set(files):
        state = uuid.uuid4().hex[:12]
    if set(known) != set(files) or before is None:
        store.write(spark.createDataFrame([(state, files)], "state string, files array<string>"), "_files")
    return f"{store.root}/state-{state}"
