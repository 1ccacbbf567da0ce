"""Queries without reference SQL, against brute-force Python over the same tables."""

import re
import xml.etree.ElementTree as ET

import pytest

from caseledger.operators import audit, management
from caseledger.sources.tables import Tables


def _fold(s):
    return None if s is None else s.rstrip(" ").lower()


def _expected_field_rows(details):
    """Field nodes of one payload, parsed with the standard library."""
    if details is None:
        return [(None, None, None, False)]
    body = re.sub(r"^\s*<\?xml[^>]*\?>", "", details)
    try:
        root = ET.fromstring(f"<payload>{body}</payload>")
    except ET.ParseError:
        return [(None, None, None, True)]
    rows = []
    for element in root.findall("auditElement"):
        for field in element.findall("field"):
            first_set = field.find("setChoice")
            first_unset = field.find("unsetChoice")

            def text(node):
                if node is None:
                    return None
                return (node.text or "")[:100]

            name = field.get("name")
            rows.append((None if name is None else name[:100], text(first_set), text(first_unset), False))
    return rows or [(None, None, None, False)]


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def test_field_changes_match_a_python_parse(tables):
    docs = {(r.workspace_id, r.artifact_id): r.control_number
            for r in tables.docs.select("workspace_id", "artifact_id", "control_number").collect()}
    expected = []
    for r in tables.audit_records.collect():
        key = (r.workspace_id, r.artifact_id)
        if key not in docs:
            continue
        for name, set_choice, unset_choice, malformed in _expected_field_rows(r.details):
            expected.append((r.workspace_id, r.record_id, r.artifact_id, docs[key], r.user_id, r.ts,
                             name, set_choice, unset_choice, malformed))
    got = [tuple(r) for r in audit.audit_field_changes(tables.audit_records, tables.docs).collect()]

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_choice_history_matches_a_lookup(tables):
    changes = audit.audit_field_changes(tables.audit_records, tables.docs)
    names = {(r.workspace_id, r.artifact_id): r.text_identifier
             for r in tables.artifacts.filter("artifact_type = 'Choice'").collect()}

    def name(ws, value):
        if value is None or not re.fullmatch(r"\s*[+-]?\d+\s*", value):
            return None
        return names.get((ws, int(value)))

    expected = sorted(
        (r.record_id, r.field_name or "", name(r.workspace_id, r.set_choice) or "",
         name(r.workspace_id, r.unset_choice) or "")
        for r in changes.collect()
    )
    history = audit.choice_history(changes, tables.artifacts, newest_first=True)
    got = sorted(
        (r.record_id, r.field_name or "", r.set_choice_name or "", r.unset_choice_name or "")
        for r in history.collect()
    )
    assert got == expected
    timestamps = [r.ts for r in history.collect()]
    assert timestamps == sorted(timestamps, reverse=True)


def test_new_matters_match_brute_force(tables):
    excluded = {"sandbox template", "master template", "internal ops"}
    managed = {_fold(r.matter_number) for r in tables.mgmt_objects.collect()
               if _fold(r.object_type) == "matter" and r.matter_number is not None}
    groups = {}
    for r in tables.workspaces.collect():
        if r.matter_number is None or _fold(r.matter_number) in excluded or _fold(r.matter_number) in managed:
            continue
        key = (_fold(r.matter_number), _fold(r.matter_name), _fold(r.client_number))
        groups.setdefault(key, []).append(r)

    def smallest(values):
        present = [v for v in values if v is not None]
        return min(present) if present else None

    expected = sorted(
        (smallest(r.matter_number for r in g), smallest(r.matter_name for r in g) or "",
         smallest(r.client_number for r in g) or "")
        for g in groups.values()
    )
    rows = management.new_matters(tables.workspaces, tables.mgmt_objects).collect()
    assert sorted((r.matter_number, r.matter_name or "", r.client_number or "") for r in rows) == expected
    guids = [r.matter_guid for r in rows]
    assert len(set(guids)) == len(guids)


def test_daily_activity_within_five_percent(tables):
    rows = tables.audit_records.collect()
    exact = {}
    for r in rows:
        entry = exact.setdefault((r.workspace_id, r.ts.strftime("%Y-%m-%d")), (set(), set()))
        entry[0].add(r.artifact_id)
        entry[1].add(r.user_id)
    got = {(r.workspace_id, r.day): (r.approx_artifacts, r.approx_users)
           for r in audit.daily_activity_approx(tables.audit_records).collect()}
    assert set(got) == set(exact)
    for k, (artifacts, users) in exact.items():
        assert abs(got[k][0] - len(artifacts)) <= 0.05 * len(artifacts)
        assert abs(got[k][1] - len(users)) <= 0.05 * len(users)
