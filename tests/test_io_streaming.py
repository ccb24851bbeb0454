"""Sinks, incremental loads and streaming jobs: round trips, restarts and stream-equals-batch."""

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from compare import assert_same_frames
from conftest import data_dir
from ledgerlake.operators import cleaning
from ledgerlake.plans import batch, ledger, streams
from ledgerlake.sources import incremental
from ledgerlake.sources.files import output_path, read_csv, read_movement_feed, sink_csv, sink_parquet
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import movements as streaming


def _same_multiset(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _scratch():
    return tempfile.mkdtemp(prefix="ledgerlake-test-")


def test_parquet_round_trip_and_empty_input_keeps_output(spark):
    out = _scratch()
    src = read_table(spark, data_dir(), "stock_movements")
    got = batch.sink_parquet_roundtrip(spark, data_dir(), out_dir=out)
    assert got.schema == src.schema and _same_multiset(got, src)
    assert sink_parquet(src.limit(0), out, "movements") is False
    assert spark.read.parquet(output_path(out, "movements", "parquet")).count() == src.count()


def test_csv_round_trip_keeps_spaces_nulls_and_empty_strings(spark):
    out = _scratch()
    src = read_table(spark, data_dir(), "sales_orders")
    got = batch.sink_csv_roundtrip(spark, data_dir(), out_dir=out)
    assert _same_multiset(got, src)
    # Made-up rows for the test: an empty string, a null and padded text must survive.
    odd = spark.createDataFrame([(1, "", None, "  x "), (2, None, "a,b", '"q"')], "k int, a string, b string, c string")
    sink_csv(odd, out, "odd")
    assert _same_multiset(read_csv(spark, output_path(out, "odd", "csv"), odd.schema), odd)


def test_incremental_load_in_two_runs_equals_one_run(spark):
    src = read_table(spark, data_dir(), "stock_movements")
    cut = "2025-06-01T00:00:00Z"
    early = src.filter(F.col("modified_date").isNull() | (F.col("modified_date") < F.lit(cut).cast("timestamp")))
    state = _scratch()
    first, c1 = incremental.load_increment(spark, early, "stock_movements", "movement_id", "modified_date", state)
    second, c2 = incremental.load_increment(spark, src, "stock_movements", "movement_id", "modified_date", state)
    third, c3 = incremental.load_increment(spark, src, "stock_movements", "movement_id", "modified_date", state)
    once = batch.movements_incremental_load(spark, data_dir(), state_dir=_scratch())
    assert c1 < c2 == c3
    assert _same_multiset(second, once) and _same_multiset(third, once)
    assert once.count() == once.select("movement_id").distinct().count()


def test_failed_run_leaves_cursor_unchanged(spark):
    state = _scratch()
    src = read_table(spark, data_dir(), "stock_movements")
    incremental.load_increment(spark, src.limit(100), "stock_movements", "movement_id", "modified_date", state)
    saved = incremental.load_cursors(spark, f"{state}/cursors")
    broken = src.withColumn("quantity", F.when(F.lit(True), F.raise_error(F.lit("boom"))).cast("decimal(18,4)"))
    with pytest.raises(Exception):
        incremental.load_increment(spark, broken, "stock_movements", "movement_id", "modified_date", state)
    assert incremental.load_cursors(spark, f"{state}/cursors") == saved


def test_inventory_first_run_uses_lookback(spark):
    got = batch.inventory_incremental_load(spark, data_dir(), state_dir=_scratch())
    assert got.filter(F.col("last_updated") < F.lit("2025-12-25T00:00:00Z").cast("timestamp")).isEmpty()
    assert got.count() == got.select("inventory_id").distinct().count()


def _split_feed(spark, parts):
    """Write the movement table as several feed files, split by movement id."""
    feed = _scratch()
    src = read_table(spark, data_dir(), "stock_movements")
    ids = list(src.agg(F.min("movement_id"), F.max("movement_id")).collect()[0])
    step = (ids[1] - ids[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo, hi = ids[0] + i * step, ids[0] + (i + 1) * step
        path = os.path.join(feed, f"part-{i}")
        src.filter((F.col("movement_id") >= lo) & (F.col("movement_id") < hi)).coalesce(1).write.parquet(path)
        paths.append(path)
    return src, feed, paths


def test_stream_ingest_restarts_without_loss_or_repeats(spark):
    src, feed, paths = _split_feed(spark, 3)
    staging = _scratch()
    out, ckpt = os.path.join(staging, "out"), os.path.join(staging, "ckpt")
    live = os.path.join(staging, "feed")
    os.makedirs(live)
    for i, p in enumerate(paths[:2]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(live, f"f{i}.parquet"))
    streaming.ingest_movements(streaming.movement_stream(spark, live, files_per_trigger=1), out, ckpt)
    streaming.ingest_movements(streaming.movement_stream(spark, live, files_per_trigger=1), out, ckpt)
    for f in os.listdir(paths[2]):
        if f.endswith(".parquet"):
            os.link(os.path.join(paths[2], f), os.path.join(live, "f2.parquet"))
    streaming.ingest_movements(streaming.movement_stream(spark, live, files_per_trigger=1), out, ckpt)
    got = spark.read.schema(src.schema).parquet(out)
    assert _same_multiset(got, cleaning.clean_movements(src))


def test_stream_balances_equal_batch_balances(spark):
    streamed = streams.stream_stock_balances(spark, data_dir())
    batch_balances = ledger.stock_balances_create(spark, data_dir())
    assert _same_multiset(streamed.select("product_id", "warehouse_id", "quantity"),
                          batch_balances.select("product_id", "warehouse_id", "quantity"))
    assert _same_multiset(streamed, batch_balances)


def test_stream_upsert_equals_batch_upsert(spark):
    assert _same_multiset(streams.stream_stock_upsert(spark, data_dir()), ledger.stock_upsert(spark, data_dir()))


def test_stream_audit_logs_each_version_once(spark):
    audited = streams.stream_audit(spark, data_dir())
    movements = read_table(spark, data_dir(), "stock_movements").select("movement_id").distinct()
    assert audited.filter(F.col("table_name") == "stock_movements").count() == movements.count()


def test_streams_match_the_batch_result_over_several_batches(spark):
    """A made-up feed with repeats, a changed warehouse, a late older version and a correction that is invalid."""
    from datetime import datetime, timedelta, timezone
    from decimal import Decimal
    from ledgerlake.operators import ledger as ops, versions
    from ledgerlake.schemas import schema_of
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)

    def movement(mid, kind, frm, to, qty, version=0):
        return (mid, "ref", 1, kind, frm, to, Decimal(qty), None, None, None, None, None, t + timedelta(hours=mid), t + timedelta(days=version))

    parts = [[movement(1, "OUT", 7, None, "4"), movement(2, "IN", None, 7, "10"), movement(3, "IN", None, 8, "5", 2), movement(6, "IN", None, 7, "1")],
             [movement(2, "IN", None, 7, "10"), movement(2, "IN", None, 8, "10", 3), movement(3, "IN", None, 8, "50", 1), movement(4, "OUT", 8, None, "3")],
             [movement(6, "IN", None, 7, "-1", 5), movement(5, "TRANSFER", 8, 9, "2"), movement(5, "TRANSFER", 8, 9, "2")]]
    feed = _scratch()
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema_of("stock_movements")).coalesce(1).write.parquet(f"{feed}/{i}")
    products, warehouses = spark.createDataFrame([(1,)], "product_id bigint"), spark.createDataFrame([(7,), (8,), (9,)], "warehouse_id bigint")
    stock = spark.createDataFrame([(1, 9, *[Decimal(3)] * 4, t), (2, 9, *[Decimal(1)] * 4, t)],
                                  "product_id bigint, warehouse_id bigint, quantity decimal(18,4), reserved_quantity decimal(18,4), "
                                  "reorder_point decimal(18,4), safety_stock decimal(18,4), last_movement_at timestamp")
    everything = spark.createDataFrame([r for p in parts for r in p], schema_of("stock_movements"))
    valid, _ = ops.split_valid(ops.validate_movements(versions.current_movements(everything), products, warehouses))
    legs = ops.movement_legs(valid)
    for at_once in (1, None):
        out = _scratch()
        stream = lambda: streaming.movement_stream(spark, f"{feed}/*", files_per_trigger=at_once)
        streaming.balance_stream(stream(), products, warehouses, f"{out}/a", f"{out}/a/checkpoint")
        assert _same_multiset(streaming.read_table_log(spark, f"{out}/a/balances", streaming.balance_schema()), ops.balances_create(legs))
        streaming.upsert_stream(stream(), stock, products, warehouses, f"{out}/b", f"{out}/b/checkpoint")
        assert _same_multiset(streaming.read_upserted(spark, stock, f"{out}/b"), ops.apply_movements(stock, legs))
        streaming.audit_stream(stream(), products, warehouses, f"{out}/c", f"{out}/c/checkpoint")
        seen = streaming.read_audit(spark, f"{out}/c").where("table_name = 'stock_movements'").count()
        assert seen == (8 if at_once else 6)


def test_scan_csv_parses_time_and_tolerates_missing_path(spark):
    from pyspark.sql.types import StructType
    from ledgerlake.sources.files import scan_csv
    folder = _scratch()
    path = os.path.join(folder, "movements.csv")
    # Made-up rows for the test, one with an unreadable time.
    with open(path, "w") as fh:
        fh.write("product_id,quantity,movement_type,modified_date\n1,50,out,2025-01-01\n2,x,in,not a date\n")
    df = scan_csv(spark, path, time_col="modified_date")
    rows = sorted(df.collect(), key=lambda r: r["product_id"])
    assert rows[0]["modified_date"] is not None and rows[1]["modified_date"] is None
    schema = StructType.fromDDL("product_id bigint, quantity double")
    assert scan_csv(spark, os.path.join(folder, "absent.csv"), schema).count() == 0


def test_report_preview_rows_and_no_data_section(spark):
    import json
    from ledgerlake.plans import kpis
    rows = batch.report_preview(spark, data_dir(), out_dir=_scratch()).collect()
    by_section = {}
    for r in rows:
        by_section.setdefault(r["section"], []).append(r)
    assert [s for s in by_section] == ["inventory_summary", "movement_summary", "warehouse_summary",
                                       "financial_summary"]
    first = sorted(kpis.inventory_summary_frame(spark, data_dir()).collect(), key=lambda r: r["product_id"])[:10]
    got = [json.loads(r["row_json"]) for r in sorted(by_section["inventory_summary"], key=lambda r: r["position"])]
    assert [g["product_id"] for g in got] == [r["product_id"] for r in first]
    assert got[0]["quantity"] == pytest.approx(first[0]["quantity"], rel=1e-9)
    sections = batch.summaries(*[spark.createDataFrame([], df.schema) for df in (
        spark.read.parquet(f"{data_dir()}/site_inventory.parquet"),
        spark.read.parquet(f"{data_dir()}/stock_movements.parquet"))], batch.DEFAULT)
    empty = batch.report_preview_rows(sections).collect()
    assert len(empty) == 4 and all(json.loads(r["row_json"]) == {"message": "No data"} for r in empty)


def test_etl_run_summarizes_the_whole_history(spark):
    from ledgerlake.plans import kpis
    out = _scratch()
    manifest = {r["path"] for r in batch.etl_run(spark, data_dir(), out_dir=out).collect()}
    cursors = incremental.load_cursors(spark, f"{out}/state/cursors")
    assert set(cursors) == {"site_inventory", "stock_movements"} and None not in cursors.values()
    for name in ("inventory_summary", "movement_summary", "warehouse_summary", "financial_summary"):
        assert any(p.endswith(f"{name}.parquet") for p in manifest)
        assert_same_frames(spark.read.parquet(f"{out}/{name}.parquet"), getattr(kpis, name)(spark, data_dir()))


def test_two_etl_runs_equal_one(spark):
    """Rows stamped after a split arrive before the second run."""
    first, whole, out = _scratch(), _scratch(), _scratch()
    for table, column in (("site_inventory", "last_updated"), ("stock_movements", "modified_date")):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").where(F.col(column).isNotNull())
        rows.where(F.col(column) < "2025-06-01").write.parquet(f"{first}/{table}.parquet")
        rows.write.parquet(f"{whole}/{table}.parquet")
    batch.etl_run(spark, first, out_dir=out)
    batch.etl_run(spark, whole, out_dir=out)
    batch.etl_run(spark, whole, out_dir=f"{out}-whole")
    for name in ("inventory_summary", "movement_summary", "warehouse_summary", "financial_summary"):
        assert_same_frames(spark.read.parquet(f"{out}/{name}.parquet"), spark.read.parquet(f"{out}-whole/{name}.parquet"))


def test_an_empty_first_run_keeps_the_lookback(spark):
    empty, state = _scratch(), _scratch()
    rows = spark.read.parquet(f"{data_dir()}/site_inventory.parquet")
    rows.limit(0).write.parquet(f"{empty}/site_inventory.parquet")
    assert batch.inventory_incremental_load(spark, empty, state_dir=state).count() == 0
    later = batch.inventory_incremental_load(spark, data_dir(), state_dir=state)
    assert 0 < later.count() < rows.count() and later.where("last_updated < '2025-12-25'").count() == 0


def test_jdbc_source_needs_the_password_variable(spark, monkeypatch):
    # Made-up connection settings for the test; no database is contacted.
    monkeypatch.delenv("LEDGERLAKE_TEST_DB_PASSWORD", raising=False)
    with pytest.raises(RuntimeError, match="LEDGERLAKE_TEST_DB_PASSWORD"):
        incremental.scan_jdbc_incremental(spark, "jdbc:postgresql://db.example/inventory", "inventory",
                                          "last_updated", None, "etl", "LEDGERLAKE_TEST_DB_PASSWORD")


def test_stream_upsert_applies_batches_in_order(spark):
    from datetime import datetime, timezone
    from decimal import Decimal
    from ledgerlake.schemas import schema_of
    feed, work = _scratch(), _scratch()
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)

    def movement(mid, mtype, frm, to, qty):
        return (mid, "ref", 1, mtype, frm, to, Decimal(qty), None, None, None, None, None, t, t)

    # Made-up feed for the test: first file opens warehouse 7 after a lost debit, second file debits it.
    first = [movement(1, "OUT", 7, None, "4"), movement(2, "IN", None, 7, "10")]
    second = [movement(3, "OUT", 7, None, "3")]
    for name, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, schema_of("stock_movements")).coalesce(1).write.parquet(f"{feed}/{name}")
    products = spark.createDataFrame([(1,)], "product_id bigint")
    warehouses = spark.createDataFrame([(7,)], "warehouse_id bigint")
    snapshot = spark.createDataFrame([], "product_id bigint, warehouse_id bigint, quantity decimal(18,4), "
                                         "reserved_quantity decimal(18,4), reorder_point decimal(18,4), "
                                         "safety_stock decimal(18,4), last_movement_at timestamp")
    stream = streaming.movement_stream(spark, f"{feed}/*", files_per_trigger=1)
    streaming.upsert_stream(stream, snapshot, products, warehouses, work, f"{work}/ckpt")
    final = streaming.read_upserted(spark, snapshot, work).collect()
    assert [(r["warehouse_id"], r["quantity"]) for r in final] == [(7, Decimal(7))]


def test_repeated_runs_append_once(spark):
    from dataclasses import replace
    from ledgerlake.plans import governance
    out, settings = _scratch(), governance.DEFAULT
    later = replace(settings, change_before="2025-01-01T00:00:00Z", change_after="2025-07-01T00:00:00Z")
    for job in (governance.audit_log_entries, governance.audit_stock_changes):
        first = job(spark, data_dir(), settings, out_dir=out).count()
        assert job(spark, data_dir(), settings, out_dir=out).count() == first > 0
        assert job(spark, data_dir(), later, out_dir=out).count() == first + job(spark, data_dir(), later).count()
    recorded = ledger.record_movements(spark, data_dir("sf0.001"), out_dir=out)
    both = ledger.record_movements(spark, data_dir(), out_dir=out)
    assert recorded.count() < both.count() == both.select("movement_id").distinct().count()


def test_csv_movement_feed(spark):
    """Made-up records: stray header names, an unreadable quantity and date, and text with every special character."""
    feed, state = f"{_scratch()}/feed.csv", _scratch()
    with open(feed, "w", encoding="utf-8") as file:
        file.write(' MOVEMENT_ID ,Product_ID,MOVEMENT_TYPE,QUANTITY,REASON, MODIFIED_DATE\n'
                   '1,5," Out",12 pcs,"a, ""b"" \\ c\né ",2025-01-02T03:04:05.000006Z\n2,5,,2.5,,2025-02-30\n3,,in,1,,\n4,6,in,-1,,2025-03-01T00:00:00Z\n')
    rows = {r["movement_id"]: r for r in batch.csv_movement_load(spark, feed, state).collect()}
    assert set(rows) == {1, 2, 4} and rows[1]["reason"] == 'a, "b" \\ c\né ' and rows[1]["movement_type"] == " Out"
    assert [rows[i]["quantity"] for i in (1, 2, 4)] == [0.0, 2.5, -1.0] and rows[2]["modified_date"] is None
    assert [r["movement_id"] for r in batch.csv_movement_load(spark, feed, state).collect()] == [4]
    assert batch.csv_movement_load(spark, feed + ".absent").count() == 0


def test_a_large_feed_file_is_read_by_several_tasks(spark, tmp_path):
    """Made-up records; only a line break inside a field needs one task for the whole file."""
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    records = [f'{i},5,IN,1,"a, ""{i}"" é"\n' for i in range(20_000)]
    header = "movement_id,product_id,movement_type,quantity,reason\n"
    plain.write_text(header + "".join(records), encoding="utf-8")
    # The line with the bare quote holds an even number of quotes, and so does the one that ends its field.
    broken.write_text(header + "".join(records) + '-1,5,5" pipe,1,"one\ntwo",5" pipe\n', encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows, whole = (read_movement_feed(spark, str(path)) for path in (plain, broken))
        assert rows.rdd.getNumPartitions() > 4 and whole.rdd.getNumPartitions() == 1
        got = {r["movement_id"]: r["reason"] for r in rows.collect()}
        assert got == {i: f'a, "{i}" é' for i in range(20_000)}
        assert {r["movement_id"]: r["reason"] for r in whole.collect()} == got | {-1: "one\ntwo"}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_an_increment_rewrites_only_the_parts_it_touches(spark, tmp_path):
    ddl, stamp = "id long, stamp timestamp, v string", lambda d: datetime(2025, 1, d, tzinfo=timezone.utc)
    first = [(i, stamp(1), "old") for i in range(100)] + [(None, None, "no id")]
    load = lambda rows: incremental.load_increment(spark, spark.createDataFrame(rows, ddl), "things", "id", "stamp", str(tmp_path), keys_per_part=10)
    before, _ = load(first)
    files = set(before.inputFiles())
    after, _ = load([(37, stamp(3), "new"), (105, stamp(2), "new")])
    kept = files & set(after.inputFiles())
    assert len(files) == 11 and len(kept) == 10 and len(after.inputFiles()) == 12
    assert {r.id: r.v for r in after.collect()} == {i: v for i, _, v in first} | {37: "new", 105: "new"}
    # A version that was not written to its end doesn't count.
    (tmp_path / "things-parts" / "v-99999999999999999999-broken").mkdir()
    again, _ = load([])
    assert again.count() == 102


def test_more_legs_take_more_tasks(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F
    from ledgerlake.schemas import schema_of
    from ledgerlake.streaming import movements as streaming
    monkeypatch.setattr(streaming, "ROWS_PER_TASK", 100)
    given = {"movement_id": "id", "product_id": "1", "to_warehouse_id": "1", "movement_type": "'IN'", "quantity": "1",
             "created_at": "timestamp_seconds(id)", "modified_date": "timestamp_seconds(id)"}
    batch = spark.range(2000).select(*[F.expr(given.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in schema_of("stock_movements")])
    one = spark.range(1, 2)
    _, _, legs = streaming.post_batch(batch, 0, one.withColumnRenamed("id", "product_id"), one.withColumnRenamed("id", "warehouse_id"), str(tmp_path))
    assert legs.count() == 2000 and legs.rdd.getNumPartitions() == 21
