"""Worked examples of each job's edge rules, on small tables built here.

Names, emails and Bates numbers below are made up for the tests.
"""

import datetime as dt
import re
from decimal import Decimal

from caseledger.config import month_period
from caseledger.operators import audit, billing, management
from tests.builders import jan, nov, table


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_billable_users_and_summary(spark):
    groups = table(spark, "user_groups", [
        {"group_id": 1, "name": "Reviewers"}, {"group_id": 2, "name": "Other Reviewers"},
        {"group_id": 9, "name": "system admins "},
    ])
    users = table(spark, "user_accounts", [
        {"user_id": 1, "first_name": "Ann", "last_name": "Lee", "email": "ann@firm.example", "enabled": True, "group_ids": [1, 2]},
        {"user_id": 2, "first_name": "Bo", "last_name": "Kim", "email": "bo@firm.example", "enabled": True, "group_ids": [9, 1]},
        {"user_id": 3, "first_name": "Cy", "last_name": "Ray", "email": "cy@firm.example", "enabled": True, "group_ids": [9]},
        {"user_id": 4, "first_name": "Di", "last_name": "Fox", "email": None, "enabled": True, "group_ids": [1]},
        {"user_id": 5, "first_name": "Ed", "last_name": "Poe", "email": "PreviewUser@firm.example", "enabled": True, "group_ids": [1]},
        {"user_id": 6, "first_name": "Fa", "last_name": "Uhl", "email": "fa@firm.example", "enabled": None, "group_ids": [1]},
    ])
    workspaces = table(spark, "workspaces", [{"workspace_id": 7, "name": "W", "group_ids": [1, 2, 9], "apps": []}])
    registry = table(spark, "registry", [{"workspace_id": 7}])
    billed = billing.billable_users(workspaces, registry, groups, users)
    assert _rows(billed, "user_name") == [("Kim, Bo",), ("Lee, Ann",)]
    summary = billing.user_summary(billed).first()
    assert (summary.user_count, summary.user_list) == (2, "Kim, Bo; Lee, Ann")


def test_attribute_sync_examples(spark):
    pairs = [("a", "b", "b", "b"), ("a", "A ", "a", "a"), ("a", None, "a", "a"),
             ("a", "", "", ""), (None, "b", None, "b"), (None, "  ", None, None)]
    records = table(spark, "mgmt_objects", [
        {"object_id": i, "object_type": "Workspace", "workspace_id": i, "name": rec, "case_team": rec}
        for i, (rec, _, _, _) in enumerate(pairs)
    ] + [{"object_id": 99, "object_type": "Client", "workspace_id": 0, "name": "a", "case_team": "a"}])
    catalog = table(spark, "workspaces", [
        {"workspace_id": i, "name": src, "keywords": src, "apps": [], "group_ids": []}
        for i, (_, src, _, _) in enumerate(pairs)
    ])
    synced = {r.object_id: r for r in management.sync_attributes(records, catalog).collect()}
    for i, (_, _, name, team) in enumerate(pairs):
        assert (synced[i].name, synced[i].case_team) == (name, team), i
    assert (synced[99].name, synced[99].case_team) == ("a", "a")


def _status_case(spark):
    # Management workspace 10 with a status pick-list lacking "Archive Pending".
    picks = [(101, "Active"), (102, "Closed"), (105, "Deleted")]
    artifacts = table(spark, "artifacts", [
        {"workspace_id": 10, "artifact_id": cid, "artifact_type": "Choice", "text_identifier": name,
         "choice_type_id": 100, "object_type": "Workspaces", "choice_type": "CaseStatus",
         "created_on": jan(1)} for cid, name in picks
    ])
    # (object id, described workspace, current link choice or None, catalog status or "missing")
    cases = [(1, 21, 101, "Active"), (2, 22, 101, "Closed"), (3, 23, 101, "missing"), (4, 24, 105, "missing"),
             (5, 25, 0, "Active"), (6, 26, None, "Active"), (7, 27, None, "missing"),
             (8, 28, 101, "Archive Pending"), (9, 29, None, "Archive Pending"), (10, 30, 101, None)]
    records = table(spark, "mgmt_objects", [
        {"object_id": o, "object_type": "Workspace", "workspace_id": w} for o, w, _, _ in cases])
    catalog = table(spark, "workspaces", [
        {"workspace_id": 10, "name": "Workspace Management", "status": "Active", "apps": [], "group_ids": []}
    ] + [{"workspace_id": w, "name": f"W{w}", "status": s, "apps": [], "group_ids": []}
         for _, w, _, s in cases if s != "missing"])
    links = table(spark, "choice_links", [
        {"workspace_id": 10, "choice_type_id": 100, "choice_id": c, "object_id": o}
        for o, _, c, _ in cases if c is not None
    ] + [{"workspace_id": 50, "choice_type_id": 100, "choice_id": 7, "object_id": 6}])
    return catalog, artifacts, records, links


def test_status_links(spark):
    catalog, artifacts, records, links = _status_case(spark)
    pick = management.status_pick_list(catalog, artifacts)
    resolved = management.resolve_status(management.status_drift_detail(records, links, pick, catalog), pick)
    updated = management.update_status_links(links, resolved, pick)
    final = management.insert_status_links(updated, links, resolved, pick)
    status = {(r.workspace_id, r.object_id): r.choice_id for r in final.collect()}
    assert status == {
        (10, 1): 101, (10, 2): 102, (10, 3): 105, (10, 4): 105, (10, 5): 101, (10, 6): 101,
        (10, 7): 105, (10, 8): 101, (10, 10): 105, (50, 6): 7,
    }
    # A second run on the result changes nothing.
    pick2 = management.status_pick_list(catalog, artifacts)
    resolved2 = management.resolve_status(management.status_drift_detail(records, final, pick2, catalog), pick2)
    again = management.insert_status_links(management.update_status_links(final, resolved2, pick2), final, resolved2, pick2)
    assert _rows(again, "workspace_id", "object_id", "choice_id") == _rows(final, "workspace_id", "object_id", "choice_id")


def test_load_file_line(spark):
    new = spark.createDataFrame(
        [(9, "Lee, Ann", dt.datetime(2024, 7, 4, 15, 5), "Alpha", "M1", None, "C1", 501, "Team A", None, "Active"),
         (10, None, dt.datetime(2024, 12, 14, 0, 30), "Beta", "M2", 7, None, None, None, None, "Closed")],
        "workspace_id bigint, created_by string, created_on timestamp_ntz, name string, matter_number string, "
        "matter_object_id bigint, client_number string, client_object_id bigint, case_team string, "
        "analyst string, status string",
    )
    lines = [r.line for r in management.workspace_load_file(new).collect()]
    assert lines == [
        management.LOAD_FILE_HEADER,
        "^2^|^10^|^^|^Dec 14 2024 12:30AM^|^Beta^|^M2^|^7^|^^|^^|^^|^^|^Closed^",
        "^2^|^9^|^Lee, Ann^|^Jul  4 2024  3:05PM^|^Alpha^|^M1^|^^|^C1^|^501^|^Team A^|^^|^Active^",
    ]


def test_choice_history_names_within_workspace(spark):
    changes = spark.createDataFrame(
        [(1, 1, 1, "C1", 2, jan(1), "F", "5", "x", False), (2, 2, 1, "C1", 2, jan(2), "F", "5", None, False)],
        "workspace_id bigint, record_id bigint, artifact_id bigint, control_number string, user_id bigint, "
        "ts timestamp_ntz, field_name string, set_choice string, unset_choice string, malformed boolean",
    )
    artifacts = table(spark, "artifacts", [
        {"workspace_id": 1, "artifact_id": 5, "artifact_type": "Choice", "text_identifier": "Hot", "created_on": jan(1)}])
    got = _rows(audit.choice_history(changes, artifacts), "workspace_id", "set_choice_name", "unset_choice_name")
    assert got == [(1, "Hot", None), (2, None, None)]


def test_period_ends_are_inclusive(spark):
    stats = table(spark, "workspace_stats", [
        {"workspace_id": 1, "ts": nov(30, 23, 59, 59, 999999), "billable_bytes": 1610612736, "cold_state": 0},
        {"workspace_id": 1, "ts": dt.datetime(2026, 12, 1), "billable_bytes": 9 * 1610612736, "cold_state": 0},
        {"workspace_id": 1, "ts": nov(1), "billable_bytes": 5368709, "cold_state": 1},
    ])
    ledger = table(spark, "ledger", [{"workspace_id": 1, "billing_month": "2026-11"}])
    got = billing.billable_storage(stats, ledger, "2026-11", month_period("2026-11")).first()
    assert got.billable_gb == Decimal("1.50")


def test_guid_per_new_matter(spark):
    catalog = table(spark, "workspaces", [
        {"workspace_id": i, "name": "W", "matter_number": m, "matter_name": "N", "client_number": "1",
         "apps": [], "group_ids": []}
        for i, m in enumerate(["M1", "m1 ", "M2", "Internal Ops", None])])
    records = table(spark, "mgmt_objects", [{"object_id": 1, "object_type": "Matter", "matter_number": "M2"}])
    got = management.new_matters(catalog, records).collect()
    assert [r.matter_number for r in got] == ["M1"]
    assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", got[0].matter_guid)


def test_edit_mentions_count_once_per_field(spark):
    rows = table(spark, "audit_records", [
        {"workspace_id": 1, "record_id": r, "artifact_id": a, "user_id": 5, "action": 4, "ts": nov(3), "details": d}
        for r, a, d in [
            (1, 10, '<auditElement><field id="7" name="F"/><field id="7" name="F"/></auditElement>'),
            (1, 10, '<auditElement><field id="7" name="F"/><field id="7" name="F"/></auditElement>'),
            (2, 11, '<auditElement><field id="7" name="F"><field id="8"'),
            (3, 12, "no fields"),
        ]])
    docs_by_field = _rows(audit.edited_documents(rows, month_period("2026-11")), "field_id", "documents")
    events_by_field = _rows(audit.edit_events(rows), "field_id", "events")
    assert docs_by_field == [(7, 2), (8, 1)]
    assert events_by_field == [(7, 3), (8, 1)]
    assert _rows(audit.edit_events(rows, users=[5], fields=[8]), "field_id", "events") == [(8, 1)]
    assert audit.edited_documents(rows, None, users=[6]).count() == 0


def test_app_listed_twice_gives_one_row(spark):
    catalog = table(spark, "workspaces", [
        {"workspace_id": 1, "name": "W", "db_location": "DB1", "group_ids": [],
         "apps": [{"app": "processing ", "installed": True}, {"app": "Processing", "installed": True},
                  {"app": "Document Translate", "installed": None}]},
        {"workspace_id": -1, "name": "T", "db_location": "DB0", "group_ids": [],
         "apps": [{"app": "Processing", "installed": True}]},
    ])
    got = _rows(billing.app_workspaces(catalog), "app", "workspace_id", "db_location")
    assert got == [("Processing", 1, "DB1")]
