"""Incremental extraction: cursors, increments and accumulated tables.

A *cursor* is the largest value of a source's incremental column that a run
has read. Cursors live in a small control table (one row per source), are
merged so that they never move back, and are saved only after the run's
outputs are written; a failed run leaves them unchanged and the next run
reads the same increment again. Re-reading rows equal to the cursor is
harmless because increments are merged by key, keeping the latest version.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ts_lit, utc
from ledgerlake.operators.versions import latest_version
from ledgerlake.sources.files import latest_version_path, write_version


# Successive ids in one part of an accumulated table: about a gigabyte of movements.
KEYS_PER_PART = 10_000_000


def filter_incremental(df: DataFrame, column: str, since) -> DataFrame:
    """Rows with ``column >= since``; with no cursor every row (nulls included) is kept."""
    if since is None:
        return df
    return df.filter(F.col(column) >= ts_lit(since))


def first_run_cursor(as_of, lookback_days: int):
    """The cursor a source without a saved cursor starts from: ``as_of - lookback_days``."""
    return utc(as_of) - timedelta(days=lookback_days)


def scan_jdbc_incremental(spark: SparkSession, url: str, table: str, column: str, since, user: str,
                          password_env: str, partition_column: str | None = None, lower_bound=None,
                          upper_bound=None, num_partitions: int = 8) -> DataFrame:
    """Read ``table`` over JDBC, keeping ``column >= since``; the filter is pushed to the database.

    The password is read from the environment variable ``password_env`` so it
    never appears in code or configuration files. With a partition column and
    bounds the read is split into ``num_partitions`` parallel range queries.
    """
    password = os.environ.get(password_env)
    if password is None:
        raise RuntimeError(f"environment variable {password_env} holds no database password")
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("user", user).option("password", password))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return filter_incremental(reader.load(), column, since)


def high_water_marks(batches: dict[str, tuple[DataFrame, str]], previous: DataFrame | None = None) -> DataFrame:
    """Cursor per source: the largest non-null value read, merged with ``previous`` (never moving back)."""
    parts = [df.agg(F.max(column).cast("timestamp").alias("cursor")).select(F.lit(src).alias("source"), "cursor")
             for src, (df, column) in batches.items()]
    new = parts[0]
    for p in parts[1:]:
        new = new.unionByName(p)
    if previous is None:
        return new
    return (new.unionByName(previous.select("source", "cursor"))
            .groupBy("source").agg(F.max("cursor").alias("cursor")))


def load_cursors(spark: SparkSession, control_dir: str) -> dict[str, object]:
    """Saved cursors by source (empty when none was saved). The control table has one row per source."""
    path = latest_version_path(spark, control_dir)
    if path is None:
        return {}
    return {r["source"]: r["cursor"] for r in spark.read.parquet(path).collect()}


def cursor_table(spark: SparkSession, control_dir: str) -> DataFrame | None:
    path = latest_version_path(spark, control_dir)
    return spark.read.parquet(path) if path else None


def save_cursors(spark: SparkSession, control_dir: str, cursors: DataFrame) -> str:
    """Store a new version of the control table (call only after the outputs are written)."""
    return write_version(cursors.select("source", "cursor").coalesce(1), control_dir)


def merge_latest(accumulated: DataFrame | None, increment: DataFrame, key: str, version_col: str) -> DataFrame:
    """Accumulated rows updated by an increment: the latest version of each key wins (null oldest)."""
    rows = increment if accumulated is None else accumulated.unionByName(increment)
    return latest_version(rows, key, version_col)


def cursor_for(cursors: dict[str, object], source_name: str, first_run_since=None):
    """The saved cursor of a source, or ``first_run_since`` while it has none (an empty run saves a null)."""
    saved = cursors.get(source_name)
    return first_run_since if saved is None else saved


def merge_increment(source: DataFrame, source_name: str, key: str, version_col: str, state_dir: str,
                    cursor, keys_per_part: int = KEYS_PER_PART) -> tuple[DataFrame, DataFrame]:
    """Read a source from ``cursor`` on and merge it into its accumulated table.

    The rows read are stored first, and both the table and the next cursor come from
    what was stored, so rows that reach a live source meanwhile wait for the next run.
    Returns the accumulated table and the rows read.

    The table is filed in parts of ``keys_per_part`` successive ids. Only parts that the increment touches are written anew, and
    since ids rise with time, these are mostly the latest. A small list, written last, names the folder of every
    part, so a run that breaks off leaves the table as it was.
    """
    spark, table_dir = source.sparkSession, f"{state_dir}/{source_name}"
    read = spark.read.parquet(write_version(filter_incremental(source, version_col, cursor), f"{table_dir}-increments"))
    listed = latest_version_path(spark, f"{table_dir}-parts")
    folders = dict(spark.read.parquet(listed).select("part", "folder").collect()) if listed else {}
    part = F.coalesce(F.floor(F.col(key) / F.lit(keys_per_part)), F.lit(-1)).cast("bigint")
    touched = [r.part for r in read.select(part.alias("part")).distinct().collect()]
    if touched:
        old = [folders[p] for p in touched if p in folders]
        merged = merge_latest(spark.read.schema(read.schema).parquet(*old) if old else None, read, key, version_col)
        # Rebalancing gathers a part in few files, and divides one that is too large for a task.
        written = write_version(merged.withColumn("key_part", part).hint("rebalance", "key_part"), table_dir, partition_by="key_part")
        folders.update({p: f"{written}/key_part={p}" for p in touched})
        write_version(spark.createDataFrame(sorted(folders.items()), "part bigint, folder string").coalesce(1), f"{table_dir}-parts")
    table = spark.read.schema(read.schema).parquet(*folders.values()) if folders else spark.createDataFrame([], read.schema)
    return table, read


def load_increment(spark: SparkSession, source: DataFrame, source_name: str, key: str, version_col: str,
                   state_dir: str, since=None, first_run_since=None,
                   keys_per_part: int = KEYS_PER_PART) -> tuple[DataFrame, object]:
    """One incremental run: filter, merge into the accumulated table, write it, then save the cursor.

    ``since`` overrides the saved cursor; ``first_run_since`` is used while no
    cursor was saved (``None`` reads everything, null stamps included).
    Returns the accumulated table as written and the new cursor.
    """
    control_dir = f"{state_dir}/cursors"
    saved = cursor_table(spark, control_dir)
    cursor = since if since is not None else cursor_for(load_cursors(spark, control_dir), source_name, first_run_since)
    table, read = merge_increment(source, source_name, key, version_col, state_dir, cursor, keys_per_part)
    # The cursor is saved only once the accumulated table is safely written.
    save_cursors(spark, control_dir, high_water_marks({source_name: (read, version_col)}, saved))
    return table, load_cursors(spark, control_dir).get(source_name)
