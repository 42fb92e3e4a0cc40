"""Rule-table lookups joined by broadcast only behind a size check.

Rule tables ("rules as data") are small by design, but nothing in the store
enforces that.  ``bounded_broadcast`` hints a broadcast only when the
optimizer's size estimate of the lookup (from file sizes and the plan) is
within ``max_bytes``; when no estimate is available it counts at most
``max_rows + 1`` rows instead.  Above the bound the join is left to Catalyst and
adaptive execution, which plan a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_ROWS = 1_000_000
SPREAD_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, when the session exposes it."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES,
                      max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    size = estimated_bytes(df)
    if size is not None:
        small = size <= max_bytes
    else:
        small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def counted_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """As ``bounded_broadcast`` for filtered or aggregated tables, whose estimate is far too
    high: counts their rows instead, up to the bound."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def spread_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` shuffled by ``key``, for a series of joins on it.

    Adaptive execution merges shuffle partitions by their compressed size, though every join
    and aggregate of the series holds its own rows in the merged task's memory.  A table above
    ``SPREAD_BYTES`` therefore keeps all ``spark.sql.shuffle.partitions``.
    """
    size = estimated_bytes(df)
    if size is not None and size <= SPREAD_BYTES:
        return df.repartition(key)
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def rule_keys(rules: DataFrame, key: str, alias: str) -> DataFrame:
    """Distinct non-null keys of a rule table as a one-column lookup ``alias``."""
    keys = rules.where(F.col(key).isNotNull()).select(F.col(key).alias(alias)).distinct()
    return bounded_broadcast(keys)


def rule_multiplicity(rules: DataFrame, key: str, alias: str, count_alias: str) -> DataFrame:
    """Number of rule rows per key, for reproducing a wide join's fan-out."""
    counts = (rules.where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias(alias)).agg(F.count(F.lit(1)).alias(count_alias)))
    return bounded_broadcast(counts)


def flag_matches(df: DataFrame, column: str, rules: DataFrame, key: str,
                 flag: str) -> DataFrame:
    """Add ``flag`` (boolean) to ``df``: whether ``column`` equals some rule key exactly."""
    marker = f"__{flag}_key"
    keys = rule_keys(rules, key, marker)
    return (df.join(keys, df[column] == keys[marker], "left")
              .withColumn(flag, F.col(marker).isNotNull())
              .drop(marker))
