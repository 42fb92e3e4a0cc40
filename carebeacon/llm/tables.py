"""Intermediate tables and gapless numbering shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebeacon.session import fresh_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str = "text") -> Column:
    """A 16-byte key that equal texts share; a null text counts as the empty one."""
    return F.unhex(F.md5(text_or_empty(column).cast("binary")))


def unit_interval(hashed: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1)."""
    return (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(float(2 ** 53))


def spread_join(many: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner",
                ways: int = 16, tasks: int | None = None) -> DataFrame:
    """Join on ``keys``, where a key may have very many rows in ``many`` but one in ``few``.

    The rows of a key are spread over ``ways`` tasks by all their values, each of which gets
    the key's rows of ``few``.  Set ``tasks`` where few bytes on both sides mean much work, which
    adaptive execution would leave to a few tasks.
    """
    spread = many.withColumn("__way", F.pmod(F.xxhash64(*many.columns), F.lit(ways)).cast("int"))
    if tasks is not None:
        spread = spread.repartition(tasks, *keys, "__way")
    every = few.withColumn("__way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return spread.join(every, [*keys, "__way"], how).drop("__way")


def number_rows(df: DataFrame, group: str, order: Sequence[str], name: str,
                bins: int = 256) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``name``.

    Equal rows are counted before they are numbered, and a group is numbered in
    ``bins`` parts side by side, so neither a large group nor a row repeated very
    often ends up in a single task.  The order within a group is arbitrary but the
    same on every run.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).withColumn(
        "__bin", F.pmod(F.xxhash64(*order), F.lit(bins)).cast("int"))
    counted = written(counted, "numbering")
    parts = counted.groupBy(group, "__bin").agg(F.sum("__n").alias("__rows"))
    before = Window.partitionBy(group).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col(group).alias("__group"), F.col("__bin").alias("__part"),
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    within = (Window.partitionBy(group, "__bin").orderBy(*order, *df.columns)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = counted.withColumn("__first", F.coalesce(F.sum("__n").over(within), F.lit(0)))
    joined = placed.join(offsets, placed[group].eqNullSafe(offsets["__group"])
                         & (placed["__bin"] == offsets["__part"]))
    start = F.col("__offset") + F.col("__first")
    return joined.select(
        *df.columns, F.explode(F.sequence(start, start + F.col("__n") - 1)).alias(name))
