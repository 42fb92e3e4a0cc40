"""Integrity checks the source store declares but does not enforce.

For each table: the key column must be unique, NOT NULL columns must be
filled, and foreign keys must point at an existing parent.  Values compare
exactly, with case and spaces.

Each table is checked in one grouped pass: rows are grouped by their key
(pre-aggregated on the map side, so a key stored millions of times costs one
partial row per task), which yields both the duplicated keys and the NULL
counts.  A foreign key is checked on its distinct values with their row counts,
anti-joined to the parent's distinct keys, so the shuffle carries values, not
rows.  Only the violation counts leave Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebeacon.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, SOURCE_TABLES

RESULT_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def _row(table: str, rule: str, column: str, count: F.Column):
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.lit(column).alias("column_name"),
                    F.coalesce(count, F.lit(0)).cast("bigint").alias("violations"))


def key_and_null_violations(df: DataFrame, table: str, key: str,
                            not_null: tuple[str, ...]) -> DataFrame:
    """Duplicated keys (distinct non-NULL values in several rows) and NULLs per column."""
    others = [c for c in not_null if c != key]
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in others])
    k = F.col(key)
    totals = per_key.agg(
        F.count_if(k.isNotNull() & (F.col("_rows") > 1)).alias("_dupes"),
        F.sum(F.when(k.isNull(), F.col("_rows")).otherwise(F.lit(0))).alias(f"_null_{key}"),
        *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in others])
    rows = [_row(table, "primary_key", key, F.col("_dupes"))]
    rows += [_row(table, "not_null", c, F.col(f"_null_{c}")) for c in not_null]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def foreign_key_violations(child: DataFrame, table: str, column: str,
                           parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-NULL reference is absent from the parent column."""
    keys = parent.where(F.col(parent_column).isNotNull()) \
        .select(F.col(parent_column).alias(column)).distinct()
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("_rows"))
    orphans = values.join(keys, column, "left_anti")
    return orphans.agg(F.sum("_rows").alias("n")).select(
        _row(table, "foreign_key", column, F.col("n")).alias("r")).select("r.*")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule with its violation count (zeros included)."""
    parts = [key_and_null_violations(tables[t], t, PRIMARY_KEYS[t], NOT_NULL[t])
             for t in SOURCE_TABLES]
    parts += [foreign_key_violations(tables[child], child, col, tables[parent], pcol)
              for child, col, parent, pcol in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)
