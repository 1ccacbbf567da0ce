"""Worked examples of jobs that follow values through time or along numbers."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from caseledger.operators import bates_overlaps, tag_restore
from caseledger.operators.differences import table_differences
from caseledger.operators.returning import returning_users_job
from caseledger.operators.sessions import review_sessions
from caseledger.operators.storage_time import storage_gb_days
from caseledger.operators.term_cover import fewest_terms
from caseledger.sources.tables import Tables
from tests.builders import nov, table

GB = 1 << 30
NOVEMBER = "2026-11-01 00:00:00", "2026-12-01 00:00:00"


def stats(spark, *samples):
    return table(spark, "workspace_stats", [dict(workspace_id=w, ts=ts, billable_bytes=gb and gb * GB, cold_state=cold) for w, ts, gb, cold in samples])


def test_storage_is_weighted_by_time(spark):
    october = dt.datetime(2026, 10, 21)
    samples = stats(spark, (1, october, 10, 0), (1, nov(11), 20, 0), (1, nov(11), 20, 0), (1, nov(12), None, 1),
                    (2, nov(1), 4, 0), (2, nov(16, 12), 8, 1), (3, october, 5, 0), (4, nov(30), 1, 0), (4, dt.datetime(2026, 12, 1), 9, 0), (5, nov(20), 7, 0))
    registry = table(spark, "registry", [dict(workspace_id=2, deleted_on=nov(21)), dict(workspace_id=3, deleted_on=october), dict(workspace_id=1)])
    got = {(r.workspace_id, r.cold_state): (r.days, r.gb_days) for r in storage_gb_days(samples, registry, *NOVEMBER).collect()}
    assert got == {(1, 0): (30, 500), (2, 0): (15.5, 62), (2, 1): (4.5, 36), (4, 0): (1, 1), (5, 0): (11, 77)}


def test_sessions_end_after_half_an_hour_without_records(spark):
    # Made-up audit records; the last one repeats.
    times = [nov(1, 9), nov(1, 9, 30), nov(1, 10, 1), nov(1, 23, 50), nov(2, 0, 20), nov(2, 0, 50, 0, 1), nov(2, 0, 50, 0, 1)]
    rows = [dict(workspace_id=1, user_id=5, record_id=min(i, 5), artifact_id=i % 2, ts=ts, action=1) for i, ts in enumerate(times)]
    docs = table(spark, "docs", [dict(workspace_id=1, artifact_id=0), dict(workspace_id=2, artifact_id=1)])
    got = review_sessions(table(spark, "audit_records", rows[:6] + [rows[5]]), docs).orderBy("started_at").collect()
    assert [(r.started_at, r.minutes, r.records, r.documents) for r in got] == [
        (nov(1, 9), 30, 2, 1), (nov(1, 10, 1), 0, 1, 1), (nov(1, 23, 50), 30, 2, 1), (nov(2, 0, 50, 0, 1), 0, 1, 0)]


@pytest.mark.parametrize("stretch", [1 << 16, 4])
def test_overlaps_and_gaps(spark, monkeypatch, stretch):
    monkeypatch.setattr(bates_overlaps, "STRETCH", stretch)
    ranges = [("A1", "A3"), ("a3 ", "A5"), ("A08", "A09"), ("B7", "B9"), ("B7", "B9"), ("B100", "B20"), ("X", "X"), ("A30", "A31"), ("A9", "A40"), (None, "A2")]
    docs = table(spark, "docs", [dict(workspace_id=1, artifact_id=i, begin_bates=b, end_bates=e) for i, (b, e) in enumerate(ranges)])
    got = {r.artifact_id: (r.overlaps, r.gap_before) for r in bates_overlaps.bates_overlaps(docs).collect()}
    assert got == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 0), 4: (1, 0), 5: (None, None), 6: (None, None), 7: (1, 0), 8: (2, 0)}


def test_tags_stand_as_restored_to_each_production(spark, sf001):
    """For several productions, the links that a restore to their creation gives."""
    t = Tables(spark, sf001)
    got = tag_restore.tags_when_produced(t.docs, t.doc_files, t.choice_links, t.audit_records, t.artifacts).cache()
    assert got.filter("not still_set").count() and got.filter("still_set").count()
    made = got.groupBy("workspace_id", "production_id").agg(F.count_if(~F.col("still_set")).alias("gone")).orderBy(F.desc("gone")).limit(3)
    productions = t.artifacts.withColumnRenamed("artifact_id", "production_id").join(made, ["workspace_id", "production_id"]).collect()
    for production in productions:
        here = F.col("workspace_id") == production.workspace_id
        edits = tag_restore.choice_edits(t.audit_records.filter(here), t.docs, str(production.created_on))
        links = tag_restore.restore_links(t.choice_links.filter(here), tag_restore.earlier_choices(edits, t.artifacts.filter(here)))
        files = t.doc_files.filter(here & (F.col("production_id") == production.production_id)).select(F.col("document_id").alias("object_id"))
        expected = {(r.object_id, r.choice_id) for r in links.filter("choice_id <> 0").join(files, "object_id", "left_semi").collect()}
        rows = got.filter(here & (F.col("production_id") == production.production_id)).collect()
        assert {(r.artifact_id, r.choice_id) for r in rows} == expected and len(rows) == len(expected)


def plain_cover(hits):
    """Greedy choice of terms for one report, from (term, document) pairs."""
    left, every, rows = {}, {d for _, d in hits}, []
    for term, document in hits:
        left.setdefault(term, set()).add(document)
    covered = set()
    while len(covered) * 20 < len(every) * 19:
        term = min(left, key=lambda t: (-len(left[t] - covered), t))
        rows.append((len(rows) + 1, term, len(left[term] - covered), len(left[term] | covered)))
        covered |= left[term]
    return rows


def test_fewest_terms_are_chosen_greedily(spark, tmp_path):
    deal = random.Random(3)
    reports = {(1, 5): [(1, "a"), (1, "b"), (1, "c"), (2, "c"), (2, "d"), (3, "d"), (3, "d")], (2, 5): [(9, "a")]}
    for report in (6, 7, 8):
        reports[1, report] = [(deal.randrange(12), f"d{deal.randrange(70)}") for _ in range(150)]
    rows = [(w, r, t, f"term {t}", deal.choice([d, d.upper() + " "])) for (w, r), hits in reports.items() for t, d in hits]
    hits = spark.createDataFrame(rows, "workspace_id long, report_id long, term_id long, term string, control_number string")
    got = fewest_terms(hits, str(tmp_path / "run")).orderBy("position").collect()
    for (workspace, report), pairs in reports.items():
        own = [(r.position, r.term_id, r.new_documents, r.covered_documents) for r in got if (r.workspace_id, r.report_id) == (workspace, report)]
        assert own == plain_cover(pairs)
    assert all(r.term == f"term {r.term_id}" for r in got)
    assert fewest_terms(hits.limit(0), str(tmp_path / "empty")).count() == 0


def test_returning_users_within_five_percent(spark, sf001):
    months = {}
    for r in Tables(spark, sf001).audit_records.select("workspace_id", "user_id", F.month("ts").alias("month")).distinct().collect():
        months.setdefault(r.workspace_id, {}).setdefault(r.month, set()).add(r.user_id)
    got = {r.workspace_id: r for r in returning_users_job(spark, sf001).collect()}
    assert set(got) == {w for w, active in months.items() if set(active) & {10, 11, 12}}
    for workspace, row in got.items():
        october, november, december = (months[workspace].get(m, set()) for m in (10, 11, 12))
        every = october | november | december
        exact = len(every), len((october & december) - november), len(october - november - december)
        assert all(abs(a - b) <= 0.05 * len(every) for a, b in zip((row.approx_users, row.approx_returning, row.approx_lapsed), exact))


def test_differences_of_two_tables(spark):
    schema = "k long, a string, b int"
    source = [(1, "x", 1), (2, None, 1), (2, None, 1), (3, "x", None), (4, "x", 1), (5, "x", 1), (5, "y", 1), (6, "x", 1), (None, "x", 1)]
    landed = [(1, "x", 1), (2, None, 1), (3, "x", 1), (4, "x", 1), (4, "x", 1), (5, "y", 1), (5, "x", 1), (7, "x", 1), (None, "y", 1)]
    a, b = spark.createDataFrame(source, schema), spark.createDataFrame(landed, schema).select("b", "a", "k")
    assert sorted(map(tuple, table_differences(a, b, ["k"]).collect()), key=str) == [
        (2, "repeated", 2, 1), (3, "changed", 1, 1), (4, "repeated", 1, 2), (6, "missing", 1, 0), (7, "extra", 0, 1), (None, "changed", 1, 1)]
    assert table_differences(a, a, ["k"]).count() == 0
    with pytest.raises(ValueError):
        table_differences(a, b.drop("b"), ["k"])
