"""The consolidated catalog, kept current by merging deliveries.

A full run cleans and joins everything again.  Here the clean tables and the catalog are
kept, and a delivery of raw rows touches only what it can change:

1. its best row per product or SKU is compared with the kept one, by the order in which
   cleaning chooses; only keys with a better row are written;
2. products are affected if their ERP row or their link changed, or if the SKU that they
   link to did;
3. the catalog rows of these products are joined again and compared with the kept ones.

Each step writes a layer (see ``sources.layers``), the catalog's last.  A merge always
starts from the tables as they were before its delivery.  One that was interrupted can
therefore be repeated, and one that was completed returns its changes and does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cellarsync.operators.reconcile import CONSOLIDATED_COLUMNS, consolidate
from cellarsync.plans.pipeline import run_concurrently
from cellarsync.session import discard, materialize
from cellarsync.sources.extracts import SCHEMAS, Extracts
from cellarsync.sources.layers import GONE, LayeredTable
from cellarsync.streaming.jobs import STREAMS

INSERTED, UPDATED, DELETED = "inserted", "updated", "deleted"


class MaintainedCatalog:
    """Clean tables and consolidated catalog under ``root``, current up to the last merged delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, root = spark, root.rstrip("/")
        self.clean, clean = {}, []
        for which, (table, key, best_rows, columns) in STREAMS.items():
            schema = best_rows(spark.createDataFrame([], SCHEMAS[table])).schema
            self.clean[which] = LayeredTable(spark, f"{root}/{which}_clean", [key], schema)
            clean.append(self._rows(which, before=0))
        schema = consolidate(clean[0], clean[2], clean[1]).schema
        changes = StructType([*schema.fields, StructField("change", StringType()),
                              StructField("changed_columns", ArrayType(StringType()))])
        self._catalog = LayeredTable(spark, f"{root}/catalog", ["product_id"], changes)

    def _rows(self, which: str, before: int | None = None) -> DataFrame:
        columns = STREAMS[which][3]
        return self.clean[which].read(before).select(*[F.col(f"best.{c}").alias(c) for c in columns])

    def catalog(self) -> DataFrame:
        """One row per linked product, as a full run over all merged deliveries would give it."""
        return self._catalog.read().select(CONSOLIDATED_COLUMNS)

    def changes(self, delivery: int) -> DataFrame:
        """What a delivery changed: product_id, change, changed_columns and the product's new catalog row."""
        rows = self._catalog.layer(delivery)
        return rows.select("product_id", "change", "changed_columns", *[c for c in CONSOLIDATED_COLUMNS if c != "product_id"])

    def _merge_clean(self, which: str, raw: DataFrame, delivery: int) -> DataFrame:
        """Write the rows that replace kept ones or are new; return their keys."""
        _, key, best_rows, _ = STREAMS[which]
        new = best_rows(raw).where(F.col(key).isNotNull())
        kept = self.clean[which].read(delivery).select(key, F.col("best").alias("kept"))
        better = new.join(kept, key, "left").where(F.col("kept").isNull() | (F.col("best") < F.col("kept")))
        return self.clean[which].write(better.select(key, "best"), delivery).select(key)

    def merge(self, delivered: Extracts, delivery: int) -> DataFrame:
        """Merge the raw rows of a delivery and return its ``changes``.

        Deliveries are numbered from 0 in the order in which they are merged.
        """
        if self._catalog.has(delivery):
            return self.changes(delivery)
        raw = {"erp": delivered.erp, "web": delivered.shop, "links": delivered.links}
        erp, web, links = run_concurrently([lambda w=which: self._merge_clean(w, raw[w], delivery) for which in STREAMS])
        now = {which: self._rows(which, delivery + 1) for which in STREAMS}
        relinked = now["links"].join(web.withColumnRenamed("sku", "id_web"), "id_web", "left_semi").select("product_id")
        affected = materialize(erp.union(links).union(relinked).distinct(), "affected-products")

        touched = materialize(now["links"].join(affected, "product_id", "left_semi"), "affected-links")
        skus = touched.select(F.col("id_web").alias("sku")).distinct()
        new = consolidate(now["erp"].join(affected, "product_id", "left_semi"), touched, now["web"].join(skus, "sku", "left_semi"))
        old = self._catalog.read(delivery).select(CONSOLIDATED_COLUMNS).join(affected, "product_id", "left_semi")
        both = old.select("product_id", F.struct("*").alias("old")).join(
            new.select("product_id", F.struct("*").alias("new")), "product_id", "full")
        differ = F.array_compact(F.array(*[
            F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in CONSOLIDATED_COLUMNS]))
        change = F.when(F.col("old").isNull(), INSERTED).when(F.col("new").isNull(), DELETED).when(F.size(differ) > 0, UPDATED)
        none = F.array().cast("array<string>")
        rows = both.withColumn("change", change).where("change IS NOT NULL").select(
            "product_id", *[F.col(f"new.{c}").alias(c) for c in CONSOLIDATED_COLUMNS if c != "product_id"], "change",
            F.when(F.col("change") == UPDATED, differ).otherwise(none).alias("changed_columns"),
            (F.col("change") == DELETED).alias(GONE))
        self._catalog.write(rows, delivery)
        discard(affected, touched)
        run_concurrently([table.compact for table in (*self.clean.values(), self._catalog)])
        return self.changes(delivery)
