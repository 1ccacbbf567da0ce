"""Landing files whose columns are not as declared."""

import datetime as dt

from caseledger.sources import ingest
from tests.builders import nov, table


def test_wrongly_typed_files_do_not_stop_the_feed(spark, tmp_path):
    source, good = tmp_path / "audit_records.parquet", dict(record_id=1, artifact_id=2, user_id=3, action=4, ts=nov(1))
    rows = table(spark, "audit_records", [dict(good, workspace_id=7), dict(good)])
    rows.coalesce(1).write.parquet(str(source))
    # Made up for the test: a workspace id that is no number, and a file without details.
    typed = spark.createDataFrame([("8", 1), ("eight", 2)], "workspace_id string, record_id int").selectExpr(
        "*", "2.0D as artifact_id", "3L as user_id", "4L as action", "timestamp_ntz'2026-11-01 00:00:00' as ts")
    typed.coalesce(1).write.mode("append").parquet(str(source))

    for _ in range(2):  # the second call finds nothing new
        landed = ingest.land_audit_records(spark, str(tmp_path), *(str(tmp_path / p) for p in ("to", "aside", "progress"))).collect()
        assert sorted((r.workspace_id, r.record_id, r.artifact_id, r.action, r.ts) for r in landed) == [
            (w, 1, 2, 4, dt.datetime(2026, 11, 1)) for w in (7, 8)]
    aside = {r.reason: r.original for r in spark.read.parquet(str(tmp_path / "aside")).collect()}
    assert set(aside) == {"workspace_id is null", "workspace_id is not bigint"} and '"eight"' in aside["workspace_id is not bigint"]


def audit_rows(spark, workspace, records):
    return table(spark, "audit_records", [dict(workspace_id=workspace, record_id=r, artifact_id=2, user_id=3, action=4, ts=nov(1)) for r in records])


def test_replaced_files_take_the_place_of_their_old_rows(spark, tmp_path):
    source, held = tmp_path / "audit_records.parquet", tmp_path / "held"
    land = lambda: sorted((r.workspace_id, r.record_id) for r in ingest.land_audit_records(
        spark, str(tmp_path), *(str(tmp_path / p) for p in ("to", "aside", "log"))).collect())

    def put(name, workspace, records):
        folder = held / f"{name}{len(records)}"
        audit_rows(spark, workspace, records).coalesce(1).write.parquet(str(folder))
        source.mkdir(exist_ok=True)
        next(folder.glob("*.parquet")).replace(source / f"{name}.parquet")

    put("a", 7, range(5))
    put("b", 7, [8, 8])
    assert land() == [(7, r) for r in [0, 1, 2, 3, 4, 8, 8]]
    put("a", 9, [1])
    assert land() == land() == [(7, 8), (7, 8), (9, 1)]
    put("c", 6, [1, 2, 3])
    (source / "b.parquet").unlink()
    assert land() == land() == [(6, 1), (6, 2), (6, 3), (9, 1)]


def test_files_that_are_not_parquet_are_set_aside(spark, tmp_path):
    source = tmp_path / "audit_records.parquet"
    audit_rows(spark, 7, [1, 2]).coalesce(1).write.parquet(str(source))
    (source / "notes.parquet").write_text("Made up for the test: text where a table should be.")
    for _ in range(2):
        landed = ingest.land_audit_records(spark, str(tmp_path), *(str(tmp_path / p) for p in ("to", "aside", "log")))
        assert sorted(r.record_id for r in landed.collect()) == [1, 2]
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert [(r.reason, r.original.endswith("notes.parquet")) for r in aside] == [("not a Parquet file", True)]


def test_a_batch_stopped_before_its_note_is_landed_once(spark, tmp_path):
    audit_rows(spark, 7, [1, 2]).coalesce(1).write.parquet(str(tmp_path / "audit_records.parquet"))
    to, aside, log = (str(tmp_path / p) for p in ("to", "aside", "log"))
    files = ingest.source_files(spark, str(tmp_path / "audit_records.parquet"))
    ingest._batch_writer(to, aside)(files.select("path"), 0)
    assert ingest.land_audit_records(spark, str(tmp_path), to, aside, log).count() == 2
