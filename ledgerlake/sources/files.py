"""File sources and sinks: CSV scans, Parquet and CSV outputs, versioned tables."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.schemas import schema_of

log = logging.getLogger(__name__)

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    # Keep leading and trailing spaces. A null is written as \N and an empty
    # string as "", so the two stay distinct when the file is read back.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "escape": "\"",
}
# A quoted field that ends on the line it starts on; quotes inside are doubled.
CLOSED_FIELD = '(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'


def output_path(out_dir: str, name: str, ext: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}.{ext}"


def _write(df: DataFrame, path: str, fmt: str, options: dict | None = None) -> bool:
    # An empty input leaves the previous output in place.
    if df.isEmpty():
        log.warning("no rows to write to %s; previous output kept", path)
        return False
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    return True


def sink_parquet(df: DataFrame, out_dir: str, name: str) -> bool:
    """Overwrite ``<out_dir>/<name>.parquet``; skip when empty. Errors propagate."""
    return _write(df, output_path(out_dir, name, "parquet"), "parquet")


def sink_csv(df: DataFrame, out_dir: str, name: str) -> bool:
    """Overwrite ``<out_dir>/<name>.csv`` with a header; skip when empty. Errors propagate."""
    return _write(df, output_path(out_dir, name, "csv"), "csv", CSV_OPTIONS)


def _csv_reader(spark: SparkSession, path: str, **changes: str) -> DataFrameReader:
    """A reader for the headed CSV text at ``path``.

    Line breaks inside quoted fields keep Spark from dividing a file among tasks. So a pass over the lines first looks for
    one with a quote outside its closed fields; without any, every record is one line and large files are read in parts.
    """
    stray_quote = F.regexp_replace("value", CLOSED_FIELD, "").contains('"')
    breaks = not spark.read.text(path).where(stray_quote).isEmpty()
    return spark.read.options(**{**CSV_OPTIONS, "multiLine": str(breaks).lower(), **changes})


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`sink_csv` (or any headed CSV) with a declared schema."""
    return _csv_reader(spark, path).schema(schema).csv(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             time_col: str | None = None) -> DataFrame:
    """Read a headed CSV; a missing path gives an empty table with ``schema`` and a warning.

    Without a schema every column is read as text; ``time_col`` is parsed
    leniently (an unreadable time becomes null).
    """
    try:
        reader = _csv_reader(spark, path)
        df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
        _ = df.schema  # resolves the path now, so a missing input shows here
    except Exception as exc:  # missing input is tolerated, as a warning
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        log.warning("input %s not found; using an empty table", path)
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if time_col and time_col in df.columns:
        df = df.withColumn(time_col, F.col(time_col).try_cast("timestamp"))
    return df


def read_movement_feed(spark: SparkSession, path: str) -> DataFrame:
    """Movements from headed CSV text, in the declared columns and types.

    Header names are trimmed and lower-cased, absent columns and unreadable values are null, and so are
    empty fields. A missing feed gives a warning and no rows.
    """
    schema = schema_of("stock_movements")
    if not path_exists(spark, path):
        log.warning("movement feed %s not found; no rows read", path)
        return spark.createDataFrame([], schema)
    raw = _csv_reader(spark, path, nullValue="").csv(path)
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    text = {c: F.nullif(F.col(c), F.lit("")) for c in raw.columns}
    return raw.select(*[text.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def append_new(rows: DataFrame, table_dir: str, key: list[str]) -> DataFrame:
    """Append the rows whose key the table doesn't hold yet, and return the whole table.

    A repeated run therefore adds nothing twice. Key columns must not be null.
    """
    spark = rows.sparkSession
    if path_exists(spark, f"{table_dir}/_SUCCESS"):
        rows = rows.join(spark.read.parquet(table_dir).select(*key), key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir)


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", partition_by: str | None = None) -> str:
    """Write ``df`` as a new version folder under ``table_dir`` and return its path.

    A table is a folder of immutable versions, so a job never overwrites data
    that its own plan is still reading.
    """
    path = f"{table_dir.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).save(path, partitionBy=partition_by)
    return path


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local disk, HDFS or an object store) and the path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _filesystem(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def child_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` that start with ``prefix`` (empty when ``path`` is absent)."""
    fs, p = _filesystem(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest version that was written to its end, or None when there is none."""
    paths = (f"{table_dir.rstrip('/')}/{name}" for name in reversed(child_dirs(spark, table_dir, "v-")))
    return next((path for path in paths if path_exists(spark, f"{path}/_SUCCESS")), None)
