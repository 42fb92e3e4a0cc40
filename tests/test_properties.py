"""Randomised checks of the encounter aggregates against a plain-Python computation.

Rows are made up: small random histories with NULL dates, repeated rows,
re-versioned encounter ids, near-miss spellings and unknown patients.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carebeacon.functions.dates import months_before
from carebeacon.operators import features as ops
from carebeacon.sources.schemas import SCHEMAS

AS_OF = dt.date(2025, 6, 30)
LINES = ["Emergency", "emergency", "Emergency ", "Psychiatry", None]
PLACES = ["Cedar Row Shelter", "Cedar Row Shelter ", "General", None]
TIMES = [None, dt.datetime(2024, 6, 29, 23, 59, 59), dt.datetime(2024, 6, 30),
         dt.datetime(2024, 12, 30), dt.datetime(2025, 3, 29, 12), dt.datetime(2025, 6, 30),
         dt.datetime(2025, 9, 28), dt.datetime(2023, 1, 1)]

row = st.tuples(st.sampled_from(["e1", "e2", "e3", "e4", "e5"]),
                st.sampled_from(["p1", "p2", "p9"]),
                st.sampled_from(TIMES), st.sampled_from(TIMES),
                st.sampled_from(PLACES), st.sampled_from(LINES))


def brute(rows):
    cut = {n: dt.datetime.combine(months_before(AS_OF, n), dt.time()) for n in (12, 6, 3)}
    out = {}
    for pid in ("p1", "p2"):
        mine = [r for r in rows if r[1] == pid]
        def ids(pred):
            return len({r[0] for r in mine if r[2] is not None and pred(r)})
        stays = [(r[3].date() - r[2].date()).days for r in mine
                 if r[2] is not None and r[2] >= cut[12] and r[3] is not None]
        admits = [r[2] for r in mine if r[2] is not None]
        out[pid] = (
            ids(lambda r: r[2] >= cut[12]), ids(lambda r: r[2] >= cut[6]),
            ids(lambda r: r[2] >= cut[3]),
            ids(lambda r: r[2] >= cut[12] and r[5] == "Emergency"),
            ids(lambda r: r[2] >= cut[12] and r[5] == "Psychiatry"),
            ids(lambda r: r[2] >= cut[12] and r[4] == "Cedar Row Shelter"),
            sum(stays) / len(stays) if stays else None,
            (AS_OF - max(admits).date()).days if admits else None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=14))
def test_encounter_aggregates_match_brute_force(spark, rows):
    enc = spark.createDataFrame(
        [(e, p, a, d, f, s, None, None, None) for e, p, a, d, f, s in rows],
        SCHEMAS["encounters"])
    patients = spark.createDataFrame([("p1",), ("p2",), ("p1",)], "patient_id string")
    lines = spark.createDataFrame([("Psychiatry", True, None, None, None),
                                   ("Psychiatry", False, None, None, None)],
                                  SCHEMAS["config_highrisk_service_lines"])
    places = spark.createDataFrame([("Cedar Row Shelter", None, None, None, None)],
                                   SCHEMAS["config_homeless_facilities"])
    got = ops.for_every_patient(patients, ops.encounter_features(enc, lines, places, AS_OF),
                                ops.ENCOUNTER_ZERO)
    got = {r.patient_id: tuple(r[c] for c in ops.ENCOUNTER_FEATURES) for r in got.collect()}
    want = brute(rows)
    assert set(got) == set(want)
    for pid in want:
        g, w = got[pid], want[pid]
        assert g[:6] == w[:6] and g[7] == w[7], (pid, g, w)
        assert (g[6] is None and w[6] is None) or abs(g[6] - w[6]) < 1e-9, (pid, g, w)


med_row = st.tuples(st.sampled_from(["m1", "m2", "m3"]), st.sampled_from(["p1", "p2", "p9"]),
                    st.sampled_from([True, False, None]),
                    st.sampled_from(["active", "Active", "ACTIVE", "on hold", None]))
flag_row = st.tuples(st.sampled_from(["f1", "f2", "f3", "f4"]), st.sampled_from(["p1", "p2", "p9"]),
                     st.sampled_from(["homelessness", "Homelessness", "food_insecurity",
                                      "housing_unstable ", None]),
                     st.sampled_from([0.2, 1.5, -0.1, None]),
                     st.sampled_from([True, False, None]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(med_row, max_size=10), st.lists(flag_row, max_size=10))
def test_medication_and_flag_aggregates_match_brute_force(spark, meds, flags):
    m = spark.createDataFrame([(i, p, None, None, None, a, s, None) for i, p, a, s in meds],
                              SCHEMAS["medications"])
    f = spark.createDataFrame([(i, p, t, None, v, None, a, None) for i, p, t, v, a in flags],
                              SCHEMAS["social_flags"])
    patients = spark.createDataFrame([("p1",), ("p2",)], "patient_id string")
    med = {r.patient_id: (r.medication_adherence_rate, r.active_medications_count)
           for r in ops.for_every_patient(patients, ops.medication_features(m),
                                          ("active_medications_count",)).collect()}
    soc = {r.patient_id: tuple(r[c] for c in ops.SOCIAL_FEATURES)
           for r in ops.for_every_patient(patients, ops.social_features(f),
                                          ops.SOCIAL_ZERO).collect()}
    for pid in ("p1", "p2"):
        active = [r for r in meds if r[1] == pid and r[3] == "active"]
        rated = [int(r[2]) for r in active if r[2] is not None]
        want_rate = sum(rated) / len(rated) if rated else None
        got_rate, got_n = med[pid]
        assert got_n == len({r[0] for r in active})
        assert (got_rate is None and want_rate is None) or abs(got_rate - want_rate) < 1e-12
        mine = [r for r in flags if r[1] == pid]
        want_flags = tuple(int(any(r[2] == t and r[4] is True for r in mine))
                           for t in ("homelessness", "food_insecurity", "housing_unstable"))
        sev = [r[3] for r in mine if r[4] is True and r[3] is not None]
        got = soc[pid]
        assert got[:3] == want_flags
        assert (got[3] is None and not sev) or abs(got[3] - sum(sev) / len(sev)) < 1e-12
