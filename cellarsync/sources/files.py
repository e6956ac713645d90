"""Which files a table is read from, and in which state they are."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame

_STATUS = re.compile(r"path=([^;]*);.*?length=(\d+);.*?modification_time=(\d+)")


def _plain(name: str) -> str:
    return re.sub("^file:/+", "file:/", name)


def file_versions(df: DataFrame) -> list[str]:
    """'path|size|time' of each file that ``df`` is read from, in order; empty if it isn't read from files.

    Every folder is listed once, however many files it holds.
    """
    sc = df.sparkSession.sparkContext
    names = {_plain(unquote(name)) for name in df.inputFiles()}
    found = []
    for folder in sorted({name.rpartition("/")[0] for name in names}):
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/")
        statuses = path.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(path)
        found += _STATUS.findall(sc._jvm.scala.runtime.ScalaRunTime.stringOf(statuses))  # one call, not one per file
    return sorted("|".join(status) for status in found if _plain(status[0]) in names)
