"""Erasure leaves nothing of a patient; research copies keep intervals but no identities."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter

import pytest

from carebeacon.plans import notes, privacy
from carebeacon.sources.tables import ClinicalTables, conform
from carebeacon.sources.versioned import read_current, write_next_version
from conftest import rows_of_spark

COLUMNS = {"rag_summaries": "summary_id string, patient_id string, source_note_ids array<string>",
           "clinical_notes": "note_id string, patient_id string, note_text string",
           "patients": "patient_id string, gender string"}
# Made up: "a" is erased; note n1 is stored for "b" as well, and summary s3 of "b" cites it.
ROWS = {
    "patients": [("a", "F"), ("a", "F"), ("A", "F"), ("b", "M"), ("b", "M"), (None, "M")],
    "clinical_notes": [("n1", "a", "shelter"), ("n1", "b", "shelter"), ("n2", "a", "x"), ("n3", "b", "y"), ("n4", None, "z")],
    "rag_summaries": [("s1", "a", ["n3"]), ("s2", "b", ["n3"]), ("s2", "b", ["n3"]), ("s3", "b", ["n3", "n1"]),
                      ("s4", "b", None), ("s5", None, []), ("s6", "b", [None])],
}


@pytest.fixture
def stores(spark, tmp_path):
    for name in privacy.PATIENT_STORES:
        rows = spark.createDataFrame(ROWS.get(name, [("a",), ("b",)]), COLUMNS.get(name, "patient_id string"))
        write_next_version(conform(rows, name, dt.datetime(2025, 1, 1)), f"{tmp_path}/{name}")
    spark.createDataFrame(ROWS["clinical_notes"], COLUMNS["clinical_notes"]).write.parquet(f"{tmp_path}/raw/clinical_notes.parquet")
    notes.index_notes(spark, f"{tmp_path}/raw", f"{tmp_path}/index")
    return str(tmp_path)


def test_erasure_reaches_every_store_and_can_be_repeated(spark, stores):
    # As if an earlier run had stopped after its first table.
    first = read_current(spark, f"{stores}/patients")
    write_next_version(first.where("patient_id IS NULL OR patient_id != 'a'"), f"{stores}/patients")

    def erase(ids):
        return {r.store: tuple(r)[1:] for r in privacy.erase_patients(spark, stores, f"{stores}/index", ids).collect()}

    assert all(removed == 0 for _, removed, _ in erase([]).values())
    got = erase(["a", "nobody", ""])
    assert got.pop("note_index") == (4, 2, 2) and got.pop("rag_summaries") == (7, 2, 5)
    assert got.pop("patients") == (4, 0, 4) and got.pop("clinical_notes") == (5, 2, 3)
    assert set(got.values()) == {(2, 1, 1)} and len(got) == 7
    left = read_current(spark, f"{stores}/rag_summaries").select("summary_id").collect()
    assert Counter(r[0] for r in left) == {"s2": 2, "s4": 1, "s5": 1, "s6": 1}
    assert {r.note_id for r in notes.read_index(spark, f"{stores}/index").collect()} == {"n3", "n4"}
    assert all(removed == 0 for _, removed, _ in erase(["a", "nobody", ""]).values())


def test_index_grows_again_after_an_erasure(spark, stores):
    privacy.erase_patients(spark, stores, f"{stores}/index", ["b"])
    more = spark.createDataFrame([("n4", None, "z"), ("n9", "c", "new")], COLUMNS["clinical_notes"])
    more.write.parquet(f"{stores}/later/clinical_notes.parquet")
    index = notes.index_notes(spark, f"{stores}/later", f"{stores}/index")
    assert sorted(r.note_id for r in index.collect()) == ["n2", "n4", "n9"]


def key(kind: str, value: str, secret: str = "s") -> str:
    return hmac.new(hashlib.sha256(f"{kind}:{secret}".encode()).digest(), value.encode(), "sha256").hexdigest()


def test_research_copy_has_keys_and_intervals_only(spark, odd_dir, tmp_path):
    got = privacy.deidentified_extract(spark, odd_dir, "s", str(tmp_path / "copy"))
    tables = ClinicalTables(spark, odd_dir)
    listed = {r.facility_name for r in tables.facility_rules.collect()}
    want, shifts = [], {}
    for r in tables.encounters.collect():
        days = shifts[r.patient_id] = int(key("shift", r.patient_id)[:15], 16) % 365 + 1
        moved = [d and d - dt.timedelta(days=days) for d in (r.admit_date, r.discharge_date)]
        want.append((key("person", r.patient_id), key("encounter", r.encounter_id), *moved, r.service_line,
                     r.discharge_disposition, int(r.facility_name in listed)))
    assert rows_of_spark(got) == sorted(want, key=repr)
    names = {r[0] for r in tables.encounters.select("patient_id").union(tables.encounters.select("encounter_id")).union(
        tables.encounters.select("facility_name")).union(tables.encounters.select("provider_id")).collect()} - {None, ""}
    for name in privacy.COPIED:
        copy = spark.read.parquet(f"{tmp_path}/copy/{name}.parquet")
        assert copy.count() == tables.table(name).count()
        assert not names & {v for r in copy.collect() for v in r if isinstance(v, str)}
    people = {(r.person_key, r.birth_year, r.zip3) for r in spark.read.parquet(f"{tmp_path}/copy/patients.parquet").collect()}
    for r in tables.patients.collect():
        days = dt.timedelta(days=int(key("shift", r.patient_id)[:15], 16) % 365 + 1)
        assert (key("person", r.patient_id), r.dob and (r.dob - days).year, r.current_zip and r.current_zip[:3]) in people
    with pytest.raises(ValueError, match="secret"):
        privacy.deidentified_extract(spark, odd_dir, "")
