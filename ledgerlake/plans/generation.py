"""Generation jobs: weighted draws, stand-in movements and orders, planted defects.

Each job takes ``(spark, data_dir)``, reads the master tables it draws from,
and returns the generated rows. The same seed gives the same rows however
the work is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import generate
from ledgerlake.plans.inputs import current_movements
from ledgerlake.sources.tables import read_table

SEED = 42


def weighted_sample(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = SEED) -> DataFrame:
    """Products drawn with replacement in proportion to how many movement rows they have."""
    counts = (read_table(spark, data_dir, "stock_movements").filter(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("weight")))
    items = read_table(spark, data_dir, "products").select("product_id").join(counts, "product_id", "left")
    return generate.weighted_sample(spark, items.fillna(0, ["weight"]), "product_id", "weight", n, seed)


def gen_movements(spark: SparkSession, data_dir: str, n: int = 500_000, seed: int = SEED) -> DataFrame:
    """Stand-in single-warehouse movements drawn from the master tables."""
    return generate.gen_movements(spark, read_table(spark, data_dir, "products"),
                                  read_table(spark, data_dir, "categories"),
                                  read_table(spark, data_dir, "warehouses"), n, seed)


def inject_defects(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = SEED) -> DataFrame:
    """The current movements with defects planted into a fixed share of rows."""
    return generate.inject_defects(current_movements(spark, data_dir), fraction, seed)


def gen_purchase_orders(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = SEED) -> DataFrame:
    return generate.gen_purchase_orders(spark, read_table(spark, data_dir, "products"),
                                        read_table(spark, data_dir, "suppliers"),
                                        read_table(spark, data_dir, "warehouses"), n, seed)


def gen_sales_orders(spark: SparkSession, data_dir: str, n: int = 200_000, seed: int = SEED) -> DataFrame:
    return generate.gen_sales_orders(spark, read_table(spark, data_dir, "products"),
                                     read_table(spark, data_dir, "warehouses"), n, seed)


def gen_products(spark: SparkSession, data_dir: str, n: int = 5_000, seed: int = SEED) -> DataFrame:
    """Stand-in products drawn over the stored categories and suppliers."""
    return generate.gen_products(spark, read_table(spark, data_dir, "categories"),
                                 read_table(spark, data_dir, "suppliers"), n, seed)


def gen_stock(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = SEED) -> DataFrame:
    """Stand-in stock records over the stored products and warehouses."""
    return generate.gen_stock(spark, read_table(spark, data_dir, "products"),
                              read_table(spark, data_dir, "warehouses"), n, seed)
