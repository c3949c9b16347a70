"""Jobs without reference SQL, checked against plain pandas computations on the same small tables."""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import functions as F

from tessera.plans import changes, events, governance, layout
from tessera.sources.tables import Tables


def _pdf(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_outbox_payloads_round_trip(spark, root):
    ch = _pdf(Tables(spark, root).posting_changes)
    as_of = pd.Timestamp("2024-12-31", tz="UTC")
    changed = pd.to_datetime(ch["changed_at"], utc=True)
    want = ch[(ch["source_lsn"] > 10000) & (changed <= as_of)]
    got = _pdf(changes.outbox_publish_batch(spark, root))
    assert sorted(got["change_id"]) == sorted(want["change_id"])
    kinds = {"I": "posting.created", "U": "posting.updated", "D": "posting.deleted"}
    by_id = want.set_index("change_id")
    for r in got.itertuples():
        src = by_id.loc[r.change_id]
        doc = json.loads(r.payload)
        assert r.event_type == kinds[src["operation_type"]]
        assert set(doc) == {"job_id", "operation_type", "changed_at", "salary_year_avg", "job_location"}
        assert doc["job_id"] == src["job_id"] and doc["job_location"] == src["job_location"]
        assert (doc["salary_year_avg"] is None) == (src["salary_year_avg"] is None)


def test_vault_current_view_and_satellite(spark, root):
    p = _pdf(Tables(spark, root).job_postings.select(*changes.DIFF_COLUMNS, "job_id", "load_timestamp"))
    p = p.drop_duplicates(["job_id", "load_timestamp"]).sort_values(["job_id", "load_timestamp"])
    cols = ["job_title_short", "job_location", "job_work_from_home", "salary_year_avg", "job_posted_date"]
    key = p[cols].astype(str).agg("|".join, axis=1)
    changed = key.ne(key.groupby(p["job_id"]).shift())
    parts = layout.data_vault(Tables(spark, root).job_postings)
    assert parts["sat_job"].count() == int(changed.sum())
    latest = p.groupby("job_id").tail(1).set_index("job_id")
    cur = _pdf(parts["current"]).set_index("job_id")
    assert len(cur) == len(latest)
    for c in ("job_title_short", "job_location"):
        assert (cur[c].fillna("<null>") == latest.loc[cur.index, c].fillna("<null>")).all()


def test_column_profile_matches_pandas(spark, root):
    p = _pdf(Tables(spark, root).job_postings.drop("required_skills"))
    prof = {r["column_name"]: r for r in governance.column_profile(spark, root).collect()}
    assert set(prof) == set(p.columns)
    n = len(p)
    for c in p.columns:
        col = p[c]
        nulls = int(col.isna().sum())
        assert math.isclose(prof[c]["null_share"], nulls / n)
        assert prof[c]["distinct_values"] == col.dropna().nunique(), c
    ids = p["job_id"]
    assert prof["job_id"]["int_type"] == ("bigint" if ids.max() > 2**31 - 1 else "int")
    assert prof["job_flags"]["int_type"] == "tinyint" and prof["job_title"]["int_type"] is None


def test_contract_check_counts_match_pandas(spark, root):
    p = _pdf(Tables(spark, root).job_postings.select("salary_year_avg", "salary_currency", "job_flags", "job_id", "job_title_short"))
    got = {r["check"]: r["failures"] for r in governance.posting_contract_check(spark, root).collect()}
    s = p["salary_year_avg"]
    assert got["salary_positive"] == int((s.notna() & (s.astype(float) <= 0)).sum())
    assert got["currency_with_salary"] == int((s.notna() & p["salary_currency"].isna()).sum())
    assert got["flags_in_range"] == int(((p["job_flags"] < 0) | (p["job_flags"] > 15)).sum())
    assert got["not_null:job_id"] == 0 and got["type:salary_year_avg"] == 0


def test_title_ladder_matches_python_walk(spark, root):
    moves = _pdf(events.application_title_moves(spark, root))
    edges = moves.groupby(["from_title", "to_title"]).size().to_dict()
    level = {"Data Analyst": 1}
    want = {("Data Analyst", 0): 1}
    for lv in range(1, 4):
        nxt = {}
        for (a, b), w in edges.items():
            if a in level:
                nxt[b] = nxt.get(b, 0) + level[a] * w
        want.update({(t, lv): c for t, c in nxt.items()})
        level = nxt
    got = {(r["job_title_short"], r["level"]): r["paths"] for r in events.title_progression_ladder(spark, root).collect()}
    assert got == want


def test_application_moves_match_python(spark, root):
    e = Tables(spark, root).candidate_events.where((F.col("event_type") == "apply") & F.col("job_id").isNotNull())
    apps = _pdf(e.dropDuplicates(["event_id"]).select("event_id", "candidate_id", "job_id", "event_timestamp"))
    from tessera.plans.common import current_postings

    titles = _pdf(current_postings(Tables(spark, root).job_postings).select("job_id", "job_title_short"))
    m = apps.merge(titles, on="job_id").sort_values(["candidate_id", "event_timestamp", "event_id"])
    m["to_title"] = m.groupby("candidate_id")["job_title_short"].shift(-1)
    want = sorted(zip(m.dropna(subset=["to_title"])["job_title_short"], m.dropna(subset=["to_title"])["to_title"]))
    got = sorted((r["from_title"], r["to_title"]) for r in events.application_title_moves(spark, root).collect())
    assert got == want
