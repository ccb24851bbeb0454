import pytest

from compare import assert_same
from conftest import data_dir
from ledgerlake.plans import batch, batch_sql, streams

CASES = [
    (batch.high_water_marks, batch_sql.HIGH_WATER_MARKS_SQL),
    (batch.movements_incremental_load, batch_sql.MOVEMENTS_INCREMENTAL_LOAD_SQL),
    (batch.inventory_incremental_load, batch_sql.INVENTORY_INCREMENTAL_LOAD_SQL),
    (batch.sink_parquet_roundtrip, batch_sql.SINK_PARQUET_SQL),
    (batch.sink_csv_roundtrip, batch_sql.SINK_CSV_SQL),
    (streams.stream_ingest_movements, batch_sql.STREAM_INGEST_MOVEMENTS_SQL),
    (streams.stream_stock_balances, batch_sql.STREAM_STOCK_BALANCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, job, sql):
    assert_same(job(spark, data_dir()), duck.sql(sql))
