"""Merging products that were entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTER_BLANKS = " \t\r\n"


def doubled_products(products: DataFrame) -> DataFrame:
    """``product_id`` and ``kept_id`` of products whose SKU equals an older one's but for case and outer white space."""
    named = products.select("product_id", F.lower(F.btrim("sku", F.lit(OUTER_BLANKS))).alias("_sku"))
    groups = named.groupBy("_sku").agg(F.min("product_id").alias("kept_id"), F.max("product_id").alias("_last")).where("kept_id < _last")
    return named.join(groups, "_sku").where("product_id > kept_id").select("product_id", "kept_id").distinct()


def point_to_kept(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the id of each merged product replaced by that of the one kept; nothing else changes."""
    kept = merged.select(F.col("product_id").alias("_merged_id"), F.col("kept_id").alias("_kept_id"))
    return rows.join(kept, F.col("product_id") == F.col("_merged_id"), "left").withColumn(
        "product_id", F.coalesce("_kept_id", "product_id")).select(*rows.columns)


def moved_rows(tables: list[DataFrame], merged: DataFrame) -> DataFrame:
    """``merged`` with the number of rows in all ``tables`` that named the merged product."""
    counts = None
    for table in tables:
        counted = table.join(merged.select("product_id"), "product_id", "left_semi").groupBy("product_id").count()
        counts = counted if counts is None else counts.unionByName(counted)
    return merged.join(counts.groupBy("product_id").agg(F.sum("count").alias("n")), "product_id", "left").select(
        "product_id", "kept_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("moved_rows"))
