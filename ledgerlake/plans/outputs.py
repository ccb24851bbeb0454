"""Publishing job results to the shared output folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import run_folder
from ledgerlake.sources.files import output_path, sink_csv, sink_parquet


def publish(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None,
            csv: bool = False) -> DataFrame:
    """Write ``df`` as Parquet (and CSV when asked) and return the written table.

    Returning the table read back cuts the lineage: later steps read the
    stored result instead of recomputing it. An empty result is not written
    and is returned as it is.
    """
    out_dir = out_dir or run_folder(spark, name)
    # The emptiness probe, the Parquet write and the CSV write share one computation.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = sink_parquet(kept, out_dir, name)
        if written and csv:
            sink_csv(kept, out_dir, name)
    finally:
        kept.unpersist()
    if not written:
        return df
    return spark.read.parquet(output_path(out_dir, name, "parquet"))
