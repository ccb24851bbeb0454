"""Running sums that stay distributed.

Spark runs a window without ``partitionBy`` in one task, and a window
partitioned by a hot key puts all of that key's rows in one task. Both scans
here split the work in two levels:

* :func:`global_running_sum` range-partitions the table by its total order, scans
  inside each partition, and adds the totals of the earlier ones (a table with
  one row per partition).
* :func:`keyed_running_sums` scans inside (key, chunk), where the chunk is a
  coarse, order-preserving function of the ordering (for example the hour of
  the event), and adds per-key offsets computed over the chunk totals, a
  table with one row per (key, chunk).

Most keys are small enough for one task, though. :func:`by_key_size` leaves those whole and
has only the others cut into chunks, which saves most shuffles.

Results are exact: partition and chunk choices only change how the work is
spread, never the numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.session import run_folder

# Rows that one task scans for keys that are not cut.
ROWS_PER_TASK = 500_000


def _order_keys(df: DataFrame, order: list[tuple[str, bool]]) -> list[Column]:
    """Numeric sort keys that all ascend: timestamps become microseconds, descending columns are negated."""
    keys = []
    for name, ascending in order:
        is_time = df.schema[name].dataType.typeName().startswith("timestamp")
        key = F.unix_micros(F.col(name)) if is_time else F.col(name)
        keys.append(key if ascending else -key)
    return keys


def by_range(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with a number ``_part`` that never decreases along ``order``, each for about equally many rows.

    The rows are range-partitioned and stored once in the shared folder, so that all later steps see the same numbers. Cuts
    follow the number of rows, however unevenly values are spread. ``partitions`` sets how many parts there are; by
    default the session's shuffle settings do.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    path = run_folder(df.sparkSession, "ranges")
    ranged.withColumn("_part", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def by_key_size(df: DataFrame, keys: list[str], work: Callable[[DataFrame, bool], DataFrame],
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``work(rows, whole)`` over all keys of ``df``, each key in one of at most two calls.

    With ``whole`` true the rows are those of keys that fit in one task, already brought together by key; otherwise they
    are those of keys with more than ``rows_per_task`` rows. ``df`` is stored once in the shared folder. Key
    columns must not be null.
    """
    path = run_folder(df.sparkSession, "keys")
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    sizes = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    is_large = F.col("_rows") > rows_per_task
    rows, any_large = sizes.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.coalesce(F.bool_or(is_large), F.lit(False))).first()
    tasks = rows // rows_per_task + 1
    if not any_large:
        return work(stored.repartition(tasks, *keys), True)
    # At most one large key per full task.
    large = F.broadcast(sizes.where(is_large).select(*keys))
    return work(stored.join(large, keys, "left_anti").repartition(tasks, *keys), True).unionByName(
        work(stored.join(large, keys, "left_semi"), False))


def global_running_sum(df: DataFrame, order: list[tuple[str, bool]], values: dict[str, Column],
                       partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``values`` over the whole table in ``order``.

    ``order`` is a list of (numeric or time column, ascending) that must define a
    total order (end it with a unique column). Each output column named in
    ``values`` holds the sum of its expression over all rows up to and
    including the row.

    For ``partitions`` see :func:`by_range`.
    """
    keys = {f"_k{i}": key for i, key in enumerate(_order_keys(df, order))}
    stored = by_range(df.withColumns(keys), list(keys), partitions)
    run = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = stored.withColumns({f"_l_{n}": F.sum(v).over(run) for n, v in values.items()})
    # One row per partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_part").agg(*[F.sum(v).alias(f"_t_{n}") for n, v in values.items()]).select(
        "_part", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values])
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.withColumns({n: _exact_sum(joined, f"_o_{n}", f"_l_{n}") for n in values}).select(*df.columns, *values)


def keyed_running_sums(df: DataFrame, keys: list[str], chunk: str | None, order: list[Column],
                       values: dict[str, Column], key_totals: bool = False,
                       key_attributes: DataFrame | None = None) -> DataFrame:
    """Inclusive running sums of ``values`` per key in ``order``, in two levels.

    ``chunk`` names a column that never decreases along ``order`` within a
    key. Scans run per (key, chunk); the offsets of earlier chunks come from
    a window over the chunk totals of each key, which holds one row per chunk
    rather than one per event, so a hot key is spread over its chunks. With
    ``key_totals`` each row also gets ``_total_<name>``, the key's grand total.
    ``key_attributes`` (one row per key) is joined to the per-chunk offsets,
    not to the rows, so its columns reach every row without another shuffle
    of the full input.

    Without a ``chunk`` each key is scanned whole; ``key_totals`` and ``key_attributes`` need one.
    """
    if chunk is None:
        run = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({n: F.sum(v).over(run) for n, v in values.items()})
    w_local = (Window.partitionBy(*keys, chunk).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_chunk = Window.partitionBy(*keys, chunk)
    # Running and whole-chunk sums come from the same partitioning, and the chunk
    # totals are read off the scanned rows, so the input is evaluated once.
    local = df.withColumns({**{f"_l_{n}": F.sum(v).over(w_local) for n, v in values.items()},
                            **{f"_c_{n}": F.sum(v).over(w_chunk) for n, v in values.items()}})
    totals = local.groupBy(*keys, chunk).agg(*[F.first(f"_c_{n}").alias(f"_t_{n}") for n in values])
    local = local.drop(*[f"_c_{n}" for n in values])
    w_prev = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum(f"_t_{n}").over(w_prev), F.lit(0)).alias(f"_o_{n}") for n in values]
    if key_totals:
        w_all = Window.partitionBy(*keys)
        cols += [F.sum(f"_t_{n}").over(w_all).alias(f"_total_{n}") for n in values]
    offsets = totals.select(*keys, chunk, *cols)
    if key_attributes is not None:
        offsets = offsets.join(key_attributes, keys, "left")
    out = local.join(offsets, [*keys, chunk])
    out = out.withColumns({n: _exact_sum(out, f"_o_{n}", f"_l_{n}") for n in values})
    return out.drop(*[f"_l_{n}" for n in values], *[f"_o_{n}" for n in values])


def _exact_sum(df: DataFrame, a: str, b: str) -> Column:
    """``a + b``; decimals of full precision give up a leading digit, as Spark would cut a decimal place."""
    kind = df.schema[b].dataType
    if isinstance(kind, DecimalType) and kind.precision == 38:
        exact = DecimalType(37, kind.scale)
        return F.col(a).cast(exact) + F.col(b).cast(exact)
    return F.col(a) + F.col(b)


def next_payload(df: DataFrame, keys: list[str], chunk: str | None, order: list[str], payload: str,
                 out: str) -> DataFrame:
    """For each row, ``payload`` of the nearest later row (by ``order`` within its key) that has one.

    ``order`` lists columns that sort each key's rows ascending; ``chunk``
    never decreases along that order. Inside a (key, chunk) the lookup is an
    incremental window over the rows in descending order; across chunks it
    comes from a window over one summary row per (key, chunk), so neither step
    holds a whole key in one task. Without a ``chunk`` each key is looked up whole.
    """
    desc = [F.col(c).desc() for c in order]
    if chunk is None:
        later_rows = Window.partitionBy(*keys).orderBy(*desc).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.last(payload, ignorenulls=True).over(later_rows))
    w_in = Window.partitionBy(*keys, chunk).orderBy(*desc).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_next_here", F.last(payload, ignorenulls=True).over(w_in))
    first = F.min_by(F.col(payload), F.when(F.col(payload).isNotNull(), F.struct(*order)))
    firsts = local.groupBy(*keys, chunk).agg(first.alias("_first"))
    w_later = Window.partitionBy(*keys).orderBy(F.col(chunk).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select(*keys, chunk, F.last("_first", ignorenulls=True).over(w_later).alias("_next_later"))
    return (local.join(later, [*keys, chunk], "left")
            .withColumn(out, F.coalesce("_next_here", "_next_later"))
            .drop("_next_here", "_next_later"))


def common_stretches(left: DataFrame, right: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Where stretches of two tables overlap on the axis of their key.

    Both tables hold ``keys``, ``lo``, ``hi`` (longs, ``lo < hi``) and further columns; the stretches of one table don't
    overlap each other within a key. The result has ``keys``, the overlap as ``lo`` and ``hi``, and both rows as structs ``l`` and ``r``.

    Every overlap ends where one of its two stretches ends, and the other one is then the next to end on its side. So
    both ends are sorted together and each looks up its next neighbour, which takes time in proportion to the rows, not
    to their pairs. For ``partitions`` see :func:`by_range`.
    """
    left_row, right_row = (F.struct(*[c for c in df.columns if c not in keys]) for df in (left, right))
    ends = left.select(*keys, F.col("hi").alias("_at"), F.lit(0).alias("_side"), left_row.alias("_l")).unionByName(
        right.select(*keys, F.col("hi").alias("_at"), F.lit(1).alias("_side"), right_row.alias("_r")), allowMissingColumns=True)
    order = ["_at", "_side"]
    stored = by_range(ends, [*keys, *order], partitions)
    for side in ("l", "r"):
        stored = next_payload(stored, keys, "_part", order, f"_{side}", f"_next_{side}")
    pairs = stored.select(*keys, F.col("_at").alias("hi"), F.when(F.col("_side") == 0, F.col("_l")).otherwise(F.col("_next_l")).alias("l"),
                          F.when(F.col("_side") == 1, F.col("_r")).otherwise(F.col("_next_r")).alias("r"))
    return pairs.withColumn("lo", F.greatest("l.lo", "r.lo")).where("l is not null and r is not null and lo < hi").select(
        *keys, "lo", "hi", "l", "r")
