"""Typed reading of the clinical tables.

``conform`` casts a loaded DataFrame to a declared schema.  A declared column
that the load does not carry at all takes its declared default (the run time for
``created_at`` and similar stamps); a column that is present keeps its values,
NULLs included.  Extra columns are dropped.  Nothing is trimmed or re-cased.

``ClinicalTables`` reads each table of a folder once, lazily, so a job only
scans the tables it uses and Catalyst prunes the columns it does not.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.functions.dates import timestamp_lit
from carebeacon.sources.schemas import DEFAULTS, NOW, SCHEMAS


def default_column(value: object, data_type, run_ts: dt.datetime | None) -> Column:
    """The literal a missing column is filled with."""
    if value == NOW:
        stamp = run_ts if run_ts is not None else dt.datetime.now().replace(microsecond=0)
        return timestamp_lit(stamp).cast(data_type)
    return F.lit(value).cast(data_type)


def conform(df: DataFrame, table: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``, filling absent columns."""
    schema = SCHEMAS[table]
    present = set(df.columns)
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(default_column(defaults[field.name], field.dataType, run_ts)
                        .alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str,
               run_ts: dt.datetime | None = None) -> DataFrame:
    """Read one table of ``data_dir`` (``<table>.parquet``) with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, table)), table, run_ts)


class ClinicalTables:
    """Lazy accessors for the clinical and rule tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 run_ts: dt.datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.run_ts = run_ts

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, self.run_ts)

    @cached_property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @cached_property
    def encounters(self) -> DataFrame:
        return self.table("encounters")

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.table("diagnoses")

    @cached_property
    def medications(self) -> DataFrame:
        return self.table("medications")

    @cached_property
    def labs_vitals(self) -> DataFrame:
        return self.table("labs_vitals")

    @cached_property
    def social_flags(self) -> DataFrame:
        return self.table("social_flags")

    @cached_property
    def clinical_notes(self) -> DataFrame:
        return self.table("clinical_notes")

    @cached_property
    def patient_risk_scores(self) -> DataFrame:
        return self.table("patient_risk_scores")

    @cached_property
    def zip_rules(self) -> DataFrame:
        return self.table("config_risk_zipcodes")

    @cached_property
    def facility_rules(self) -> DataFrame:
        return self.table("config_homeless_facilities")

    @cached_property
    def service_line_rules(self) -> DataFrame:
        return self.table("config_highrisk_service_lines")

    @cached_property
    def doc_type_rules(self) -> DataFrame:
        return self.table("config_highrisk_doc_types")


def apply_defaults(load: DataFrame, table: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Fill declared defaults into a load that omits columns; explicit NULLs stay NULL."""
    return conform(load, table, run_ts)
