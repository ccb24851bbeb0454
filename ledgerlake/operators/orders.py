"""Patterns in sales orders: customers entered under several spellings, and products bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

GRAM = 3  # letters of a group
ORDERS_PER_TASK = 10_000


def same_customers(orders: DataFrame, name: str = "customer_name") -> DataFrame:
    """Pairs of spellings that differ in at most a tenth of their characters, with the number of orders of each.

    Case and white space don't count. Only names that share a rare group of letters are compared: of the groups of
    a name, ordered from rare to common over all names, one more is looked up than the allowed changes can destroy, so similar names
    always meet, while a common word such as "trading" brings none together.
    """
    spellings = orders.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(F.count("*").alias("orders")).withColumn(
        "form", F.btrim(F.regexp_replace(F.lower("name"), r"[ \t\r\n]+", " ")))
    # A name of n characters can differ from its partner in n / 9 of them at most.
    forms = spellings.select("form", F.length("form").alias("n")).distinct()
    long = forms.where("n >= 9")
    grams = F.transform(F.sequence(F.lit(1), F.col("n") - GRAM + 1), lambda i: F.col("form").substr(i, F.lit(GRAM)))
    groups = long.select("form", "n", F.explode(grams).alias("gram")).groupBy("form", "n", "gram").count().select(
        "form", "n", "gram", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
    uses = groups.groupBy("gram", "copy").agg(F.count("*").alias("uses"))
    rare = groups.join(uses, ["gram", "copy"]).withColumn("place", F.row_number().over(
        Window.partitionBy("form").orderBy("uses", "gram", "copy"))).where(F.col("place") <= GRAM * F.floor(F.col("n") / 9) + 1)
    a, b = (rare.select("gram", "copy", F.col("form").alias(f"form_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab")
    allowed = F.floor(F.greatest("n_a", "n_b") / 10)
    alike = a.join(b, ["gram", "copy"]).where((F.col("form_a") < F.col("form_b")) & (F.abs(F.col("n_a") - F.col("n_b")) <= allowed)).select(
        "form_a", "form_b", allowed.alias("allowed")).distinct().withColumn("distance", F.levenshtein("form_a", "form_b")).where(
        "distance <= allowed").select("form_a", "form_b", "distance")
    one, other = (spellings.select(F.col("form").alias(f"form_{s}"), F.struct("name", "orders").alias(s)) for s in "ab")
    different = alike.join(one, "form_a").join(other, "form_b").select("a", "b", "distance")
    equal = one.join(other, F.col("form_a") == F.col("form_b")).where("a.name < b.name").select("a", "b", F.lit(0).alias("distance"))
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return different.unionByName(equal).select(
        first["name"].alias("name_a"), second["name"].alias("name_b"), "distance", first["orders"].alias("orders_a"), second["orders"].alias("orders_b"))


def products_sold_together(lines: DataFrame, least: int = 10, orders_per_task: int = ORDERS_PER_TASK) -> DataFrame:
    """Sets of two or more products that lie together in at least ``least`` orders, found by frequent-pattern growth.

    ``lift`` tells how many times more often the products meet than if they were bought independently. Each task holds
    the pattern trees of about ``orders_per_task`` orders, so more orders take more tasks, not more memory.
    """
    lines = lines.where("sales_order_id is not null and product_id is not null").select("sales_order_id", "product_id")
    total = lines.select("sales_order_id").distinct().count()
    tasks = total // orders_per_task + 1
    baskets = lines.repartition(tasks, "sales_order_id").groupBy("sales_order_id").agg(F.collect_set("product_id").alias("items"))
    # Support is a share of all baskets; half an order less keeps rounding from raising the limit.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1)), numPartitions=tasks).fit(baskets).freqItemsets
    single = lines.distinct().groupBy(F.col("product_id").alias("product")).agg((F.count("*") / total).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("products"), F.col("freq").alias("orders"))
    return sets.select("products", "orders", F.explode("products").alias("product")).join(single, "product").groupBy("products", "orders").agg(
        F.product("share").alias("_chance")).select("products", "orders", (F.col("orders") / total / F.col("_chance")).alias("lift"))
