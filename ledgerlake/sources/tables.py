"""Reading the inventory tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import schema_of
from ledgerlake.session import apply_required_conf


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table and bring it to its declared column order and types.

    The projection is a pure cast/select on top of the Parquet scan, so column
    pruning and filter pushdown still reach the file reader. Reading also pins
    the session settings the jobs rely on (UTC time zone, adaptive execution),
    so calendar dates and timestamp text are always UTC.
    """
    apply_required_conf(spark)
    schema = schema_of(table)
    raw = spark.read.parquet(table_path(data_dir, table))
    present = set(raw.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)
