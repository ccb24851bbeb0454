"""The batch ETL job and its pieces: incremental loads, sinks, report and cursors.

``etl_run`` extracts site inventory and movements incrementally, merges the
increments into accumulated tables (latest version per key), cleans them,
computes the four KPI summaries, writes them as Parquet (and CSV when
enabled), renders the report preview, and only then advances the cursors.
"""

from __future__ import annotations

import html
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import cleaning, financial, inventory, movement, versions, warehouse
from ledgerlake.operators.audit import JSON_OPTIONS
from ledgerlake.plans.outputs import publish
from ledgerlake.plans.settings import DEFAULT, Settings
from ledgerlake.schemas import schema_of
from ledgerlake.session import apply_required_conf, run_folder
from ledgerlake.sources import incremental
from ledgerlake.sources.files import output_path, read_csv, read_movement_feed, sink_csv, sink_parquet, write_version
from ledgerlake.sources.tables import read_table, table_path

PREVIEW_ROWS = 10
# Environment variable holding the password of a JDBC inventory source.
DB_PASSWORD_ENV = "LEDGERLAKE_DB_PASSWORD"
NO_DATA = '{"message": "No data"}'

# Report sections in page order, with the columns ordering their preview rows
# (ascending, nulls first).
SECTIONS = [
    ("inventory_summary", ["product_id"]),
    ("movement_summary", ["product_id"]),
    ("warehouse_summary", ["site_id", "dst"]),
    ("financial_summary", ["inventory_id"]),
]


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A source table read with its declared schema (session pinned to UTC, as for every job)."""
    apply_required_conf(spark)
    return spark.read.schema(schema_of(table)).parquet(table_path(data_dir, table))


def high_water_marks(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Cursor per source from whole reads of inventory (last_updated) and movements (modified_date).

    The cursors are merged with those already in the control table under
    ``state_dir`` (none on a first run), stored as its new version, and the
    stored table is returned.
    """
    state_dir = state_dir or run_folder(spark, "high_water_marks")
    control_dir = f"{state_dir}/cursors"
    marks = incremental.high_water_marks({
        "site_inventory": (read_source(spark, data_dir, "site_inventory"), "last_updated"),
        "stock_movements": (read_source(spark, data_dir, "stock_movements"), "modified_date"),
    }, incremental.cursor_table(spark, control_dir))
    return spark.read.parquet(incremental.save_cursors(spark, control_dir, marks))


def movements_incremental_load(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load the movement feed by modified_date into the accumulated movement table.

    A first run reads every row (null dates included); later runs read from the
    saved cursor. The result is the accumulated table: the latest version of each movement.
    """
    state_dir = state_dir or run_folder(spark, "movements_incremental_load")
    table, _ = incremental.load_increment(spark, read_source(spark, data_dir, "stock_movements"),
                                          "stock_movements", "movement_id", "modified_date", state_dir)
    return table


def inventory_source(spark: SparkSession, data_dir: str, since=None, jdbc: dict | None = None) -> DataFrame:
    """Site inventory from the data folder, or from a database table.

    ``jdbc`` holds ``url``, ``table`` and ``user``, and optionally ``password_env``, the
    environment variable with the password. The cursor filter is pushed to the database. With
    ``partition_column``, ``lower_bound``, ``upper_bound`` and ``num_partitions`` it is read in parallel ranges.
    """
    if not jdbc:
        return read_source(spark, data_dir, "site_inventory")
    options = {"password_env": DB_PASSWORD_ENV, **jdbc}
    return incremental.scan_jdbc_incremental(spark, column="last_updated", since=since, **options)


def inventory_incremental_load(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                               state_dir: str | None = None, jdbc: dict | None = None) -> DataFrame:
    """Extract inventory rows changed since the cursor (without one: as_of minus the lookback).

    See :func:`inventory_source` for reading from a database.
    """
    state_dir = state_dir or run_folder(spark, "inventory_incremental_load")
    first = incremental.first_run_cursor(settings.as_of, settings.lookback_days)
    saved = incremental.cursor_for(incremental.load_cursors(spark, f"{state_dir}/cursors"), "site_inventory", first)
    table, _ = incremental.load_increment(spark, inventory_source(spark, data_dir, saved, jdbc), "site_inventory",
                                          "inventory_id", "last_updated", state_dir, first_run_since=first)
    return table


def csv_movement_load(spark: SparkSession, feed: str, state_dir: str | None = None) -> DataFrame:
    """Load movements from headed CSV text into a table, from the saved cursor on.

    Header names may differ in case and blanks. A missing or unreadable quantity is 0, an
    unreadable time is null, records without a product are dropped, and repeats stay. A missing feed
    gives a warning and no rows. The cursor, the largest ``modified_date`` loaded, is saved after the write.
    """
    apply_required_conf(spark)
    state_dir = state_dir or run_folder(spark, "csv_movement_load")
    control_dir = f"{state_dir}/cursors"
    cursor = incremental.cursor_for(incremental.load_cursors(spark, control_dir), "movement_feed")
    rows = incremental.filter_incremental(read_movement_feed(spark, feed), "modified_date", cursor)
    loaded = spark.read.parquet(write_version(cleaning.clean_movements(rows), f"{state_dir}/movement_feed"))
    incremental.save_cursors(spark, control_dir, incremental.high_water_marks(
        {"movement_feed": (loaded, "modified_date")}, incremental.cursor_table(spark, control_dir)))
    return loaded.select("movement_id", "product_id", "movement_type", "from_warehouse_id", "to_warehouse_id",
                         F.col("quantity").cast("double").alias("quantity"), "reason", "modified_date")


def sink_parquet_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the movement table as Parquet under the name ``movements`` and read it back."""
    out_dir = out_dir or run_folder(spark, "sink_parquet")
    df = read_table(spark, data_dir, "stock_movements")
    sink_parquet(df, out_dir, "movements")
    return spark.read.parquet(output_path(out_dir, "movements", "parquet"))


def sink_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write sales orders as headed CSV under the name ``sales_orders`` and read them back."""
    out_dir = out_dir or run_folder(spark, "sink_csv")
    df = read_table(spark, data_dir, "sales_orders")
    sink_csv(df, out_dir, "sales_orders")
    return read_csv(spark, output_path(out_dir, "sales_orders", "csv"), df.schema)


def summaries(inv: DataFrame, mov: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """The four KPI summaries from cleaned current inventory and movements."""
    timed = cleaning.resolve_event_time(mov, "modified_date")
    return {
        "inventory_summary": inventory.inventory_summary(inv, mov, settings.as_of, settings.dead_stock_days),
        "movement_summary": movement.movement_summary(timed, settings.trend_window_days),
        "warehouse_summary": warehouse.warehouse_summary(inv, mov, settings.default_capacity),
        "financial_summary": financial.financial_summary(inv, settings.holding_cost_rate,
                                                         a=settings.class_a_share, b=settings.class_b_share),
    }


def report_preview_rows(sections: dict[str, DataFrame], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of each section as JSON, or one no-data row for an empty section.

    Each preview is an ordered top-``n`` (a per-partition top-n and a merge),
    so no section is sorted or collected whole. The no-data rows are decided
    over the (at most ``n`` + 1 rows per section) union, so every section's
    plan runs once.
    """
    parts = []
    for page, (name, order_cols) in enumerate(SECTIONS):
        df = sections[name]
        order = [F.col(c).asc_nulls_first() for c in order_cols]
        top = df.orderBy(*order).limit(n)
        ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                            F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("row_json"))
        parts.append(ranked.select(F.lit(name).alias("section"), F.lit(page).alias("_page"), "position",
                                   "row_json", F.lit(True).alias("_data")))
        parts.append(df.sparkSession.range(1).select(F.lit(name).alias("section"), F.lit(page).alias("_page"),
                                                     F.lit(1).alias("position"), F.lit(NO_DATA).alias("row_json"),
                                                     F.lit(False).alias("_data")))
    rows = reduce(DataFrame.unionByName, parts)
    has_data = F.max(F.col("_data").cast("int")).over(Window.partitionBy("section")) == 1
    return (rows.withColumn("_has_data", has_data).filter(F.col("_data") | ~F.col("_has_data"))
            .select("section", F.col("position").cast("int").alias("position"), "row_json", "_page")
            .orderBy("_page", "position").drop("_page"))


def render_report(rows: list) -> str:
    """A small HTML page from the (bounded) preview rows."""
    out = ["<html><head><meta charset='utf-8'><title>Inventory report</title></head><body>"]
    current = None
    for r in rows:
        if r["section"] != current:
            if current is not None:
                out.append("</ol>")
            current = r["section"]
            out.append(f"<h2>{html.escape(current)}</h2><ol>")
        out.append(f"<li><code>{html.escape(r['row_json'])}</code></li>")
    if current is not None:
        out.append("</ol>")
    out.append("</body></html>")
    return "\n".join(out)


def write_report(spark: SparkSession, preview, out_dir: str) -> str:
    """Write the report page; the preview holds at most 40 rows, so it is rendered on the driver."""
    page = render_report(preview if isinstance(preview, list) else preview.collect())
    path = output_path(out_dir, "report", "html")
    spark.createDataFrame([(page,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path


def report_preview(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                   out_dir: str | None = None) -> DataFrame:
    """Preview rows of the four summaries over the current tables; also writes the report page."""
    out_dir = out_dir or run_folder(spark, "report_preview")
    inv = cleaning.clean_inventory(versions.current_inventory(read_table(spark, data_dir, "site_inventory")))
    mov = cleaning.clean_movements(versions.current_movements(read_table(spark, data_dir, "stock_movements")))
    rows = report_preview_rows(summaries(inv, mov, settings)).collect()
    write_report(spark, rows, out_dir)
    # At most forty rows, already on the driver for the page.
    return spark.createDataFrame(rows, "section string, position int, row_json string")


def etl_run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, out_dir: str | None = None,
            state_dir: str | None = None, jdbc: dict | None = None, movement_feed: str | None = None) -> DataFrame:
    """Run the batch job end to end and return a manifest of what it wrote.

    A first run reads the whole history; later runs read what changed since and merge it into the
    accumulated tables, so the summaries always cover everything. Inventory comes from the data folder or a database
    (``jdbc``, see :func:`inventory_source`), movements from the folder or the CSV text at ``movement_feed``.

    Order of effects: merge the increments, write the summaries and the report, then save the
    cursors, so a failure before the end leaves the cursors where they were.
    """
    out_dir = out_dir or run_folder(spark, "etl_run")
    state_dir = state_dir or f"{out_dir}/state"
    control_dir = f"{state_dir}/cursors"
    saved = incremental.load_cursors(spark, control_dir)
    current, reads = {}, {}

    def extract(table: str, key: str, column: str, enabled: bool, source) -> None:
        if not enabled:
            current[table] = spark.createDataFrame([], schema_of(table))
            return
        cursor = incremental.cursor_for(saved, table)
        current[table], read = incremental.merge_increment(source(cursor), table, key, column, state_dir, cursor)
        reads[table] = (read, column)

    extract("site_inventory", "inventory_id", "last_updated", settings.inventory_source_enabled,
            lambda since: inventory_source(spark, data_dir, since, jdbc))
    extract("stock_movements", "movement_id", "modified_date", settings.movement_source_enabled,
            lambda _: read_movement_feed(spark, movement_feed) if movement_feed
            else read_source(spark, data_dir, "stock_movements"))
    outputs = summaries(cleaning.clean_inventory(current["site_inventory"]),
                        cleaning.clean_movements(current["stock_movements"]), settings)
    manifest, written = [], {}
    for name, df in outputs.items():
        csv = settings.csv_output and name in ("inventory_summary", "movement_summary")
        written[name] = publish(spark, df, name, out_dir, csv=csv)
        manifest.append((name, output_path(out_dir, name, "parquet")))
        if csv:
            manifest.append((name, output_path(out_dir, name, "csv")))
    manifest.append(("report", write_report(spark, report_preview_rows(written), out_dir)))
    if reads:
        incremental.save_cursors(spark, control_dir,
                                 incremental.high_water_marks(reads, incremental.cursor_table(spark, control_dir)))
    return spark.createDataFrame(manifest, "artifact string, path string")
