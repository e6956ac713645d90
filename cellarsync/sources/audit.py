"""JSON audit records: stage metrics written by a run and read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_audit(df: DataFrame, path: str) -> None:
    """Write records as JSON lines, replacing an earlier record set at ``path``."""
    df.write.mode("overwrite").json(path)


def read_audit(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)
