"""Tables that micro-batches append to.

A log has one folder per micro-batch, so a batch writes in proportion to what it brings, and a replayed batch
rewrites its own folder instead of applying twice. Rows are filed by a part number, so a batch reads only the parts that it
touches. After a number of batches their folders are folded into one, which holds what still matters of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.files import child_dirs, path_exists

PARTS = 16


def hashed_part(*columns: str) -> Column:
    """One of ``PARTS`` part numbers for equal values of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int")


@dataclass(frozen=True)
class Log:
    """``part`` files each row; ``fold`` reduces all rows so far to those that later reads need, every ``fold_every`` batches."""

    spark: SparkSession
    folder: str
    part: Column
    fold: Callable[[DataFrame], DataFrame]
    fold_every: int = 16

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and return them as written."""
        numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        path = self._write(numbered, f"batch-{batch_id:012d}")
        return self.spark.read.schema(numbered.schema).parquet(path).drop("part")

    def touched(self, batch_id: int) -> list[int]:
        """The parts that a batch wrote to."""
        return [int(n.split("=")[1]) for n in child_dirs(self.spark, f"{self.folder}/batch-{batch_id:012d}", "part=")]

    def read(self, before: int | None = None, parts: list[int] | None = None) -> DataFrame | None:
        """Rows of all batches (or those before ``before``) in all or some ``parts``; None if there are none."""
        base, names = self._folders(before)
        wanted = None if parts is None else {f"part={n}" for n in parts}
        held = [f"{self.folder}/{n}/{part}" for n in base + names for part in child_dirs(self.spark, f"{self.folder}/{n}", "part=")
                if wanted is None or part in wanted]
        return self.spark.read.parquet(*held) if held else None

    def fold_before(self, batch_id: int) -> None:
        """Fold the batches before ``batch_id`` if there are enough of them."""
        if len(self._folders(batch_id)[1]) >= self.fold_every and (rows := self.read(batch_id)) is not None:
            self._write(self.fold(rows), f"upto-{batch_id:012d}")

    def _write(self, rows: DataFrame, name: str) -> str:
        # Rebalancing gathers the rows of a part in few files, and divides a part that is too large for one task.
        rows.withColumn("part", self.part).hint("rebalance", "part").write.partitionBy("part").mode("overwrite").parquet(f"{self.folder}/{name}")
        return f"{self.folder}/{name}"

    def _folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """The newest folded folder, and the complete folders of later batches."""
        number = lambda name: int(name.split("-")[1])
        done = lambda name: path_exists(self.spark, f"{self.folder}/{name}/_SUCCESS")
        folded = [n for n in child_dirs(self.spark, self.folder, "upto-") if before is None or number(n) <= before]
        base = next(([n] for n in reversed(folded) if done(n)), [])
        first = number(base[0]) if base else 0
        return base, [n for n in child_dirs(self.spark, self.folder, "batch-")
                      if number(n) >= first and (before is None or number(n) < before) and done(n)]
