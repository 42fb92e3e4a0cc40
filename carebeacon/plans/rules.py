"""What the risk rules are worth, and what an edit of them would change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeacon.functions.dates import DEFAULT_AS_OF, as_date, midnight_lit, months_before
from carebeacon.operators import features as ops
from carebeacon.operators import model as m
from carebeacon.operators.lookups import counted_broadcast
from carebeacon.plans.audits import RULES
from carebeacon.plans.risk import SCORE_AS_OF, best_score_per_patient, scoring_rows
from carebeacon.session import shared_dir
from carebeacon.sources.tables import ClinicalTables, conform

#: The feature columns that rules decide.
RULE_FEATURES = ("is_high_risk_zip", "zip_risk_weight", "highrisk_visits_12mo", "homeless_facility_visits_12mo",
                 "highrisk_notes_count_12mo")


def rule_values(records: DataFrame, table: str) -> DataFrame:
    """(patient_id, rule_table, value) for every value in ``records`` that a rule could list."""
    values = F.array(*[F.struct(F.lit(rules).alias("rule_table"), F.col(column).alias("value"))
                       for rules, (_, of, column) in RULES.items() if of == table])
    return records.select("patient_id", F.inline(values)).where(F.col("value").isNotNull())


def rule_evidence(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How often patients with each value that rules can list go on to visit a listed facility.

    Values come from the year before ``as_of``, visits from the 90 days after it.  ``lift``
    compares a value's share of such patients with that of all patients.
    """
    as_of, tables = as_date(as_of), ClinicalTables(spark, data_dir)

    def in_last_year(day: str) -> Column:
        return (F.col(day) >= midnight_lit(months_before(as_of, 12))) & (F.col(day) < midnight_lit(as_of))

    seen = (rule_values(tables.patients, "patients")
            .union(rule_values(tables.encounters.where(in_last_year("admit_date")), "encounters"))
            .union(rule_values(tables.clinical_notes.where(in_last_year("note_date")), "clinical_notes")))
    labels = ops.forward_label(tables.patients, tables.encounters, tables.facility_rules, as_of).withColumnRenamed(
        "label_homeless_risk_90d", "positive")
    everyone = labels.agg(F.avg("positive")).first()[0]
    measured = seen.distinct().join(labels, "patient_id").groupBy("rule_table", "value").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("positive").alias("positives"))
    listed = None
    for name, (key, _, _) in RULES.items():
        keys = tables.table(name).select(F.lit(name).alias("rule_table"), F.col(key).alias("value")).dropna().distinct()
        listed = keys if listed is None else listed.union(keys)
    rate = F.try_divide(F.col("positives"), F.col("patients"))
    return measured.join(listed.withColumn("is_listed", F.lit(True)), ["rule_table", "value"], "full").fillna(
        False, ["is_listed"]).fillna(0, ["patients", "positives"]).select(
        "rule_table", "value", "is_listed", "patients", "positives", rate.alias("positive_rate"),
        F.try_divide(rate, F.lit(everyone).cast("double")).alias("lift"))


class ProposedRules(ClinicalTables):
    """The tables of a folder, with other contents for some of its rule tables."""

    def __init__(self, spark: SparkSession, data_dir: str, proposed: dict[str, DataFrame]) -> None:
        if unknown := sorted(set(proposed) - set(RULES)):
            raise ValueError(f"no rule tables: {', '.join(unknown)}")
        super().__init__(spark, data_dir)
        self.proposed = proposed

    def table(self, name: str) -> DataFrame:
        return conform(self.proposed[name], name) if name in self.proposed else super().table(name)


def changed_rule_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """(patient_id, changed_features) for patients whose rule features differ between two tables.

    A patient can have several rows; a feature has changed if its set of values has.
    """
    def values(feature: str, proposed: bool) -> Column:
        # Wrapped, so that a missing value is one of the set.
        value = F.when(F.col("proposed") == proposed, F.struct(feature))
        return F.sort_array(F.collect_set(value)).alias(f"{feature}_{'new' if proposed else 'old'}")

    columns = ["patient_id", *RULE_FEATURES]
    both = old.select(*columns, F.lit(False).alias("proposed")).union(new.select(*columns, F.lit(True))).distinct()
    sets = both.groupBy("patient_id").agg(*[values(f, side) for f in RULE_FEATURES for side in (False, True)])
    changed = F.array_compact(F.array(*[
        F.when(F.col(f"{f}_old") != F.col(f"{f}_new"), F.lit(f)) for f in RULE_FEATURES]))
    return sets.select("patient_id", changed.alias("changed_features")).where(F.size("changed_features") > 0)


def rule_change_impact(spark: SparkSession, data_dir: str, model_path: str, proposed: dict[str, DataFrame],
                       as_of: dt.date = SCORE_AS_OF) -> DataFrame:
    """Patients whose features an edit of the rules would change, with both scores and bands.

    ``proposed`` maps rule tables to their new contents.  Nothing stored is changed, and the saved
    model scores both versions of these patients' features; no one else is scored.
    """
    shared_dir(spark)
    model, as_of = m.RiskModel.load(model_path), as_date(as_of)
    old, new = (scoring_rows(tables, as_of, model.features).checkpoint() for tables in (
        ClinicalTables(spark, data_dir), ProposedRules(spark, data_dir, proposed)))
    changed = changed_rule_features(old, new).checkpoint()
    affected = counted_broadcast(changed.select("patient_id"))
    out = changed
    for side, rows in (("old", old), ("new", new)):
        scores = best_score_per_patient(model.score(rows.join(affected, "patient_id", "left_semi")))
        out = out.join(scores.withColumnsRenamed(
            {"risk_score": f"{side}_score", "risk_category": f"{side}_category"}), "patient_id")
    return out.select("patient_id", "changed_features", "old_score", "new_score", "old_category", "new_category")
