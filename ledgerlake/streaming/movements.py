"""Structured Streaming jobs over the movement feed.

* :func:`ingest_movements` appends each new feed file, cleaned, to a Parquet
  table; the checkpoint records which files were processed.
* :func:`balance_stream`, :func:`upsert_stream` and :func:`audit_stream` keep stock
  balances, an updated stock snapshot, and an audit log.

The last three share one ledger (:func:`post_batch`). Each micro-batch first drops repeats and versions
older than those already known. It then appends the accepted versions and their legs, and takes back the legs of the versions they
replace. The balances of the keys it touched follow from their legs as they stand, so
whatever the order and grouping of deliveries, the result is that of the batch jobs.

All tables are logs (:mod:`ledgerlake.streaming.logs`), so a batch writes in proportion to what it brings, and reads
only the parts of the history that it touches.

:func:`alert_stream` watches for products that stay out of stock, by the times at which movements arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators import audit, cleaning, ledger
from ledgerlake.operators.planning import ROWS_PER_TASK, stockout_periods
from ledgerlake.operators.versions import latest_version
from ledgerlake.schemas import BALANCE_DDL, schema_of
from ledgerlake.sources.files import child_dirs, path_exists
from ledgerlake.streaming.logs import Log, hashed_part

IDS_PER_PART = 1 << 20
ALERT_AFTER = "INTERVAL 7 DAYS"


def movement_stream(spark: SparkSession, feed_dir: str, pattern: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Read feed files from ``feed_dir`` as a stream with the declared movement schema."""
    reader = spark.readStream.schema(schema_of("stock_movements"))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(feed_dir)


def ingest_movements(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Clean each new file once and append it to the Parquet table at ``out_dir``.

    Runs until every available file is processed, then stops; a rerun with
    the same checkpoint resumes after the last processed file.
    """
    query = (cleaning.clean_movements(stream).writeStream.format("parquet")
             .option("path", out_dir).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def balance_schema() -> StructType:
    return StructType.fromDDL(BALANCE_DDL)


def _latest_known(rows: DataFrame) -> DataFrame:
    return latest_version(rows, "movement_id", "modified_date")


def movement_log(spark: SparkSession, folder: str, fold=_latest_known) -> Log:
    """Accepted movement versions, filed by ranges of ids: new movements touch the latest parts only."""
    return Log(spark, folder, F.floor(F.col("movement_id") / IDS_PER_PART), fold)


def _touched_movements(log: Log, batch: DataFrame, batch_id: int) -> DataFrame | None:
    """What the log knows of the movements in a batch."""
    parts = [r[0] for r in batch.select(log.part).distinct().collect()]
    known = log.read(batch_id, parts)
    return None if known is None else known.join(batch.select("movement_id").distinct(), "movement_id", "left_semi")


def _standing(legs: DataFrame) -> DataFrame:
    """Legs that were added and not taken back."""
    columns = [c for c in legs.columns if c not in ("sign", "batch_id")]
    return legs.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign > 0").drop("sign")


def _folded_legs(legs: DataFrame) -> DataFrame:
    return _standing(legs).withColumns({"sign": F.lit(1), "batch_id": F.lit(-1).cast("bigint")})


def post_batch(batch: DataFrame, batch_id: int, products: DataFrame, warehouses: DataFrame,
               ledger_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Post a micro-batch to the ledger.

    Returns the accepted movement versions, the (product, warehouse) keys they touch, and all legs of
    these keys as they stand now.
    """
    spark = batch.sparkSession
    movements = movement_log(spark, f"{ledger_dir}/movements")
    posted = Log(spark, f"{ledger_dir}/legs", hashed_part(*ledger.KEY), _folded_legs)
    for log in (movements, posted):
        log.fold_before(batch_id)
    rows = latest_version(batch, "movement_id", "modified_date")
    known = _touched_movements(movements, batch, batch_id)
    if known is not None:
        # A missing stamp is older than any other.
        stamp = lambda c: F.coalesce(F.unix_micros(c), F.lit(-(2 ** 63)))
        known = _latest_known(known)
        rows = rows.join(known.select("movement_id", stamp(F.col("modified_date")).alias("_known")), "movement_id", "left").where(
            F.col("_known").isNull() | (stamp(F.col("modified_date")) > F.col("_known"))).drop("_known")
    accepted = movements.append(ledger.validate_movements(rows, products, warehouses), batch_id)
    legs = ledger.movement_legs(accepted.where("valid")).withColumn("sign", F.lit(1))
    if known is not None:
        replaced = known.where("valid").join(accepted.select("movement_id"), "movement_id", "left_semi")
        legs = legs.unionByName(ledger.movement_legs(replaced).withColumn("sign", F.lit(-1)))
    touched = posted.append(legs, batch_id).select(*ledger.KEY).distinct()
    held = posted.read(batch_id + 1, posted.touched(batch_id))
    standing = _standing(legs.limit(0) if held is None else held.join(touched, ledger.KEY, "left_semi").repartition(
        held.count() // ROWS_PER_TASK + 1, *ledger.KEY, "movement_id"))
    return accepted, touched, standing


def _run(stream: DataFrame, step, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _last_rows(log: DataFrame) -> DataFrame:
    """The last logged row of every key."""
    last = F.max_by(F.struct(*[c for c in log.columns if c not in ledger.KEY]), "batch_id").alias("last")
    return log.groupBy(*ledger.KEY).agg(last).select(*ledger.KEY, "last.*")


def table_log(spark: SparkSession, table_dir: str) -> Log:
    """A table with one row per (product, warehouse), kept by a stream."""
    return Log(spark, table_dir, hashed_part(*ledger.KEY), _last_rows)


def _keep(rows: DataFrame, touched: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Log the new rows of all touched keys; a key without one is logged as gone."""
    log = table_log(rows.sparkSession, table_dir)
    log.fold_before(batch_id)
    return log.append(touched.join(rows.withColumn("present", F.lit(True)), ledger.KEY, "left"), batch_id)


def read_table_log(spark: SparkSession, table_dir: str, schema: StructType, before: int | None = None,
                   parts: list[int] | None = None) -> DataFrame:
    """A table kept by one of the streams: the last logged row of every key that isn't gone."""
    log = table_log(spark, table_dir).read(before, parts)
    if log is None:
        return spark.createDataFrame([], schema)
    return _last_rows(log).where("present").select(*schema.names)


def balance_stream(stream: DataFrame, products: DataFrame, warehouses: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep the balance of every (product, warehouse) under ``out_dir/balances``; every leg counts."""
    def step(batch: DataFrame, batch_id: int) -> None:
        _, touched, legs = post_batch(batch, batch_id, products, warehouses, f"{out_dir}/ledger")
        _keep(ledger.balances_create(legs), touched, f"{out_dir}/balances", batch_id)

    _run(stream, step, checkpoint)


def upsert_stream(stream: DataFrame, snapshot: DataFrame, products: DataFrame, warehouses: DataFrame,
                  out_dir: str, checkpoint: str) -> None:
    """Keep ``snapshot`` with all movements applied (trigger rule); see :func:`read_upserted`."""
    def step(batch: DataFrame, batch_id: int) -> None:
        _, touched, legs = post_batch(batch, batch_id, products, warehouses, f"{out_dir}/ledger")
        rows = ledger.apply_movements(snapshot.join(touched, ledger.KEY, "left_semi"), legs)
        _keep(rows, touched, f"{out_dir}/stock", batch_id)

    _run(stream, step, checkpoint)


def read_upserted(spark: SparkSession, snapshot: DataFrame, out_dir: str) -> DataFrame:
    """The snapshot as the stream left it: rows of untouched keys are those of ``snapshot``."""
    stock = read_table_log(spark, f"{out_dir}/stock", snapshot.schema)
    return snapshot.join(stock.select(*ledger.KEY), ledger.KEY, "left_anti").unionByName(stock)


def audit_stream(stream: DataFrame, products: DataFrame, warehouses: DataFrame, out_dir: str,
                 checkpoint: str, user: str | None = None) -> None:
    """Log an audit row for every accepted movement version and every balance a batch changed.

    A movement row holds the new image; a balance row the old and the new one. Rows carry the time of the newest version
    in their batch, so a replay writes the same rows.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted, touched, legs = post_batch(batch, batch_id, products, warehouses, f"{out_dir}/ledger")
        after = _keep(ledger.balances_create(legs), touched, f"{out_dir}/balances", batch_id).where("present").select(
            *balance_schema().names)
        parts = table_log(spark, f"{out_dir}/balances").touched(batch_id)
        before = read_table_log(spark, f"{out_dir}/balances", balance_schema(), batch_id, parts).join(touched, ledger.KEY, "left_semi")
        at = F.lit(accepted.agg(F.max("modified_date")).head()[0]).cast("timestamp").alias("changed_at")
        by = F.lit(user).cast("string").alias("changed_by")
        movements = accepted.select(
            F.lit("stock_movements").alias("table_name"), F.lit("INSERT").alias("operation"),
            F.col("movement_id").alias("record_id"), by, at,
            audit.row_json(F.struct(F.struct(*batch.columns).alias("new"))).alias("diff"))
        key = F.concat_ws("|", *ledger.KEY)
        balances = audit.capture_changes(before.withColumn("balance_key", key), after.withColumn("balance_key", key), "balance_key").select(
            F.lit("stock_balances").alias("table_name"), "operation", F.lit(None).cast("bigint").alias("record_id"), by, at,
            audit.row_json(F.struct("old", "new")).alias("diff"))
        rows = movements.unionByName(balances).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").parquet(f"{out_dir}/audit/batch-{batch_id:012d}")

    _run(stream, step, checkpoint)


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """All audit rows written so far; fails before the first batch."""
    names = [n for n in child_dirs(spark, f"{out_dir}/audit", "batch-") if path_exists(spark, f"{out_dir}/audit/{n}/_SUCCESS")]
    return spark.read.parquet(*[f"{out_dir}/audit/{n}" for n in names])


def _arrival_changes(versions: DataFrame) -> DataFrame:
    """What each movement version changes when it arrives: its legs come, and those of the version before go."""
    following = F.lead("modified_date").over(Window.partitionBy("movement_id").orderBy("modified_date"))
    valid = versions.withColumn("_next", following).where("valid")
    # A leg takes its time from created_at.
    came = ledger.movement_legs(valid.withColumn("created_at", F.col("modified_date")))
    went = ledger.movement_legs(valid.where("_next is not null").withColumn("created_at", F.col("_next"))).withColumn("delta", -F.col("delta"))
    return came.unionByName(went).select(*ledger.KEY, "moved_at", "delta")


def _summed_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*ledger.KEY, "moved_at").agg(F.sum("delta").cast(ledger.QTY).alias("delta"))


def stretch_schema() -> StructType:
    return StructType.fromDDL("product_id bigint, warehouse_id bigint, stretches array<struct<out_since:timestamp,ended_at:timestamp>>")


def alert_stream(stream: DataFrame, products: DataFrame, warehouses: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Raise an alert for every (product, warehouse) that stays out of stock for seven days of arrival time.

    Each batch logs the movement versions that are new, and works out the stretches without stock of the keys they touch, also where
    they arrive late. It then writes all alerts that are due by the newest arrival, for untouched keys too; see
    :func:`read_alerts`. Versions without an arrival time are ignored.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = movement_log(spark, f"{out_dir}/versions", fold=lambda rows: rows)
        log = Log(spark, f"{out_dir}/changes", hashed_part(*ledger.KEY),
                  lambda rows: _summed_changes(rows).withColumn("batch_id", F.lit(-1).cast("bigint")))
        for each in (versions, log):
            each.fold_before(batch_id)
        arrived = batch.where("modified_date is not null").dropDuplicates(["movement_id", "modified_date"])
        known = _touched_movements(versions, batch, batch_id)
        if known is not None:
            arrived = arrived.join(known.select("movement_id", "modified_date"), ["movement_id", "modified_date"], "left_anti").select(*batch.columns)
        new = versions.append(ledger.validate_movements(arrived, products, warehouses), batch_id)
        changes = _arrival_changes(new if known is None else new.unionByName(known))
        if known is not None:  # what was logged for these movements so far is taken back
            changes = changes.unionByName(_arrival_changes(known).withColumn("delta", -F.col("delta")))
        touched = log.append(_summed_changes(changes), batch_id).select(*ledger.KEY).distinct()
        held = log.read(batch_id + 1, log.touched(batch_id))
        if held is not None:
            legs = _summed_changes(held.join(touched, ledger.KEY, "left_semi").repartition(
                held.count() // ROWS_PER_TASK + 1, *ledger.KEY, "moved_at"))
            rows = stockout_periods(legs).groupBy(*ledger.KEY).agg(F.collect_list(F.struct(F.col("started_at").alias("out_since"), "ended_at")).alias("stretches"))
            _keep(rows, touched, f"{out_dir}/stretches", batch_id)
        # The newest arrival so far; earlier batches left theirs with their alerts.
        earlier = [r[0] for r in _alerts(spark, out_dir, batch_id).select("clock").limit(1).collect()]
        clock = max([t for t in [*earlier, batch.agg(F.max("modified_date")).head()[0]] if t], default=None)
        due = F.col("out_since") + F.expr(ALERT_AFTER)
        alerts = read_table_log(spark, f"{out_dir}/stretches", stretch_schema(), batch_id + 1).select(*ledger.KEY, F.inline("stretches")).where(
            (due <= F.lit(clock).cast("timestamp")) & (F.col("ended_at").isNull() | (F.col("ended_at") > due)))
        now = spark.range(1).select(F.lit(clock).cast("timestamp").alias("clock"))
        now.join(alerts.select(*ledger.KEY, "out_since", due.alias("alerted_at")), how="left").write.mode("overwrite").parquet(
            f"{out_dir}/alerts/batch-{batch_id:012d}")

    _run(stream, step, checkpoint)


def _alerts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The alerts as the last complete batch left them, and the newest arrival it knew, also if there are no alerts."""
    names = [n for n in child_dirs(spark, f"{out_dir}/alerts", "batch-") if before is None or int(n.split("-")[1]) < before]
    last = next((n for n in reversed(names) if path_exists(spark, f"{out_dir}/alerts/{n}/_SUCCESS")), None)
    schema = "clock timestamp, product_id bigint, warehouse_id bigint, out_since timestamp, alerted_at timestamp"
    return spark.read.schema(schema).parquet(f"{out_dir}/alerts/{last}") if last else spark.createDataFrame([], schema)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far: ``product_id, warehouse_id, out_since, alerted_at``."""
    return _alerts(spark, out_dir).where("alerted_at is not null").drop("clock")
