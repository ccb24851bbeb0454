"""What streams keep between micro-batches, and the alerts built on it. All movements here are made up."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import ledger, versions
from ledgerlake.schemas import schema_of
from ledgerlake.streaming import logs
from ledgerlake.streaming import movements as streaming
from ledgerlake.streaming.logs import Log, hashed_part

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
WEEK = timedelta(days=7)


@pytest.fixture(autouse=True)
def few_parts(monkeypatch):
    monkeypatch.setattr(logs, "PARTS", 4)


def movement(mid, product, kind, frm, to, qty, arrived):
    return (mid, "ref", product, kind, frm, to, Decimal(qty), None, None, None, None, None, START, arrived)


def legs_of(row):
    _, _, product, kind, frm, to, qty = row[:7]
    if qty <= 0:
        return []
    return [((product, w), sign * qty) for w, sign in ((frm, -1), (to, 1)) if w is not None]


def plain_alerts(rows):
    """Plays the feed arrival by arrival."""
    rows, alerts = {(r[0], r[13]): r for r in rows if r[13]}.values(), set()
    instants = sorted({r[13] for r in rows})
    out_since, seen = {}, set()

    def due(key, until, ended):
        if (since := out_since.get(key)) and since + WEEK <= until and (since + WEEK < until or not ended):
            alerts.add((*key, since, since + WEEK))

    for at in instants:
        current = {}
        for r in sorted((r for r in rows if r[13] <= at), key=lambda r: r[13]):
            current[r[0]] = r
            seen |= {key for key, _ in legs_of(r)}
        stock = dict.fromkeys(seen, 0)
        for r in current.values():
            for key, delta in legs_of(r):
                stock[key] += delta
        for key, quantity in stock.items():
            if quantity > 0:
                due(key, at, True)
                out_since.pop(key, None)
            else:
                out_since.setdefault(key, at)
    for key in seen:
        due(key, instants[-1], False)
    return alerts


def made_feed(rng, n):
    rows = []
    for i in range(n):
        kind = rng.choice(["IN", "OUT", "OUT", "TRANSFER"])
        frm, to = rng.sample([7, 8, 9], 2)
        row = movement(i, rng.randrange(1, 4), kind, frm if kind != "IN" else None, to if kind != "OUT" else None,
                       rng.randrange(1, 9), START + timedelta(days=rng.randrange(90), hours=rng.randrange(3)))
        rows += [row] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.3:  # a later version, sometimes an invalid one
            rows.append((*row[:6], Decimal(rng.randrange(-2, 9)), *row[7:13], row[13] + timedelta(days=rng.randrange(1, 20))))
    return rows + [(*rows[0][:13], None)]


def known(spark):
    return (spark.createDataFrame([(p,) for p in range(1, 4)], "product_id bigint"),
            spark.createDataFrame([(w,) for w in (7, 8, 9)], "warehouse_id bigint"))


@pytest.mark.parametrize("files, fold_every", [(1, 16), (4, 2)])
def test_alerts_equal_playing_the_feed(spark, tmp_path, monkeypatch, files, fold_every):
    monkeypatch.setattr(Log, "__init__", lambda self, *a, init=Log.__init__, **k: init(self, *a, **{"fold_every": fold_every, **k}))
    rng, feed, out = random.Random(files), str(tmp_path / "feed"), str(tmp_path / "out")
    rows = made_feed(rng, 60)
    want = plain_alerts(rows)
    rng.shuffle(rows)  # files hold any rows in any order
    products, warehouses = known(spark)
    for i in range(files):
        spark.createDataFrame(rows[i::files], schema_of("stock_movements")).coalesce(1).write.parquet(f"{feed}/{i}")
        if i in (0, files - 1):  # the stream stops and starts again from its checkpoint
            streaming.alert_stream(streaming.movement_stream(spark, f"{feed}/*", files_per_trigger=1), products, warehouses, out, f"{out}/checkpoint")
    got = [(r.product_id, r.warehouse_id, *[t.astimezone(timezone.utc) for t in (r.out_since, r.alerted_at)]) for r in streaming.read_alerts(spark, out).collect()]
    assert len(want) > 3 and len(got) == len(want) and set(got) == want


def test_folded_ledger_keeps_balances(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Log, "__init__", lambda self, *a, init=Log.__init__, **k: init(self, *a, **{"fold_every": 2, **k}))
    rows, feed, out = [r for r in made_feed(random.Random(9), 60) if r[13]], str(tmp_path / "feed"), str(tmp_path / "out")
    for i in range(4):
        spark.createDataFrame(rows[i::4], schema_of("stock_movements")).coalesce(1).write.parquet(f"{feed}/{i}")
    products, warehouses = known(spark)
    streaming.balance_stream(streaming.movement_stream(spark, f"{feed}/*", files_per_trigger=1), products, warehouses, out, f"{out}/checkpoint")
    valid, _ = ledger.split_valid(ledger.validate_movements(versions.current_movements(
        spark.createDataFrame(rows, schema_of("stock_movements"))), products, warehouses))
    want = ledger.balances_create(ledger.movement_legs(valid))
    got = streaming.read_table_log(spark, f"{out}/balances", streaming.balance_schema())
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_batch_reads_only_touched_parts_however_long_the_history(spark, tmp_path):
    """Over 50 equal batches the rows read for one key don't grow but by that key's own."""
    log = Log(spark, str(tmp_path), hashed_part("key"), lambda rows: rows.groupBy("key").agg(F.max("batch_id").alias("batch_id")).select("key", "batch_id"), fold_every=8)
    read = {}
    for batch in range(50):
        log.fold_before(batch)
        log.append(spark.range(20).coalesce(1).select(F.col("id").alias("key")), batch)
        if 10 <= batch < 18 or batch == 49:
            read[batch] = log.read(batch + 1).count()
    assert read[49] <= max(n for b, n in read.items() if b < 18) <= 20 * 9
    one = spark.range(1).select(hashed_part("id")).head()[0]
    parts = log.read(50, [one])
    assert 0 < parts.count() < read[49] and all(f"part={one}/" in f for f in parts.inputFiles())
