"""Worked examples of the checks before delivery and of restoring tags."""

import datetime as dt

from caseledger.operators import page_check, review, tag_restore
from caseledger.config import month_period
from tests.builders import nov, table


def test_pages_against_their_range(spark):
    docs = [dict(workspace_id=1, artifact_id=i, begin_bates=b, end_bates=e) for i, b, e in [(1, "A01", "a03 "), (2, "A10", "A10"), (3, "A11", None), (4, "B5", "B4"), (5, "A12", "A13")]]
    pages = [(1, "A01"), (1, "a1 "), (1, "A04"), (2, "A0010"), (3, "COVER"), (4, None), (5, "A12"), (5, None)]
    files = [dict(workspace_id=1, file_id=i, document_id=d, file_type=3, production_id=9, bates_number=b) for i, (d, b) in enumerate(pages)]
    targets = spark.createDataFrame([(1, 9)], "workspace_id long, production_id long")
    rows = page_check.production_page_check(table(spark, "docs", docs), table(spark, "doc_files", files), targets).collect()
    got = {r.artifact_id: (r.expected_pages, r.missing_pages, r.stray_pages, r.shared_pages) for r in rows}
    assert got == {1: (3, 2, 1, 2), 3: (None, None, None, 0), 4: (None, None, None, 0), 5: (2, 1, 1, 0)}


def test_users_without_activity(spark):
    accounts = spark.createDataFrame(
        [(1, 1, "a", "A"), (1, 2, "a", "A"), (1, 3, "b", "B"), (2, 1, "a", "A"), (2, 3, "b", "B")],
        "workspace_id long, user_id long, email string, user_name string",
    )
    # One account of user a is active in workspace 1; b was before and after the month.
    events = [(1, 2, nov(30, 23, 59, 59, 999999)), (1, 3, dt.datetime(2026, 10, 31)), (1, 3, dt.datetime(2026, 12, 1))]
    audit = table(spark, "audit_records", [dict(workspace_id=w, user_id=u, ts=t) for w, u, t in events])
    rows = review.unused_access(accounts, audit, month_period("2026-11")).collect()
    assert {(r.workspace_id, r.email): r.last_active for r in rows} == {(1, "b"): dt.datetime(2026, 10, 31), (2, "a"): None, (2, "b"): None}


def test_tags_before_an_edit(spark):
    payload = lambda sets=(), unsets=(): "<auditElement><field>%s%s</field></auditElement>" % (
        "".join(f"<setChoice>{c}</setChoice>" for c in sets), "".join(f"<unsetChoice>{c}</unsetChoice>" for c in unsets))
    edits = [  # artifact, hour, details
        (1, 0, '<?xml version="1.0" encoding="utf-16"?>' + payload([10, 11], [11, 12])),
        (1, 1, payload([12], [10, 11])),
        (2, 0, payload([10, 99])),
        (2, 1, "<auditElement><field>"),  # truncated for the test
        (3, 0, None),
        (9, 0, payload([10])),  # not a document
    ]
    audit = [dict(workspace_id=1, record_id=i, artifact_id=a, action=4, ts=dt.datetime(2026, 12, 1, h), details=d) for i, (a, h, d) in enumerate(edits)]
    audit.append(dict(workspace_id=1, record_id=50, artifact_id=3, action=4, ts=nov(30), details=payload([10])))
    docs = table(spark, "docs", [dict(workspace_id=1, artifact_id=i) for i in (1, 2, 3)])
    choices = table(spark, "artifacts", [dict(workspace_id=1, artifact_id=c, artifact_type="Choice", choice_type_id=5) for c in (10, 11, 12)])
    links = [(10, 1), (10, 1), (99, 2), (10, 2), (10, 3), (10, 3), (10, 9)]
    now = table(spark, "choice_links", [dict(workspace_id=1, choice_type_id=5, choice_id=c, object_id=o) for c, o in links])

    found = tag_restore.choice_edits(table(spark, "audit_records", audit), docs, "2026-12-01 00:00:00")
    assert [r.record_id for r in found.filter("malformed").collect()] == [3]
    earlier = tag_restore.earlier_choices(found, choices)
    then = tag_restore.restore_links(now, earlier)
    assert sorted((r.choice_id, r.object_id) for r in then.collect()) == [(10, 3), (10, 3), (10, 9), (11, 1), (12, 1), (99, 2)]
    again = tag_restore.restore_links(then, earlier)
    assert sorted(again.collect()) == sorted(then.collect())
