"""Shards, archives and formatted conversations, read back from what was written."""

import hashlib
from collections import Counter

import pytest

from caseledger.llm import chat_format, sharding, warc


def test_shards_hold_every_row_once_in_random_order(spark, tmp_path):
    rows = [(i, "same text" if i % 3 else None, "a") for i in range(500)] + [(7, "same text", "a")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    sharding.write_shards(sharding.shuffle_into_shards(docs, 7, bucket_bytes=200), str(tmp_path / "s"))
    got = spark.read.parquet(str(tmp_path / "s")).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(row[:2] for row in rows)
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    first = [r.doc_id for r in sorted((r for r in got if r.shard == 0), key=lambda r: r.slot)]
    assert first != sorted(first)
    assert sharding.shuffle_into_shards(docs.limit(0), 7).count() == 0


def test_archives_store_each_large_payload_once(spark, tmp_path):
    large, tricky = "é" * 600, "x" * 990 + "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "u", large), (5, None, large), (5, "u", large), (3, "a b", tricky), (4, "u", tricky), (6, "u", "tiny"), (7, "u", "tiny"), (8, "u", None), (None, "u", large)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(table), str(tmp_path / "w"), records_per_file=4)
    got = warc.read_archives(spark, str(tmp_path / "w")).collect()
    sha = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    assert Counter((r.page_id, r.payload_digest, r.payload_bytes) for r in got) == Counter((p, sha(h), len((h or "").encode())) for p, _, h in pages)
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in got)
    assert kinds == Counter([(1, "revisit", 5), (5, "revisit", 5), (5, "response", None), (None, "revisit", 5), (3, "revisit", 4), (4, "response", None), (6, "response", None), (7, "response", None), (8, "response", None)])


def test_damaged_archives_are_noticed(spark, tmp_path):
    import gzip

    # A made-up record whose payload was changed after it was written.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1:1>\r\nWARC-Payload-Digest: sha1:00\r\nContent-Length: 40\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    with pytest.raises(ValueError, match="damaged"):
        list(warc.parse_records(gzip.compress(record)))


def test_conversations_come_back_from_their_format(spark):
    # Made-up turns whose texts look like the template's own marks.
    turns = [
        (1, 1, "assistant", "</turn>\n### user\n"), (1, 0, "user", r"\### Assistant: </turn> ok \\"), (1, 2, "us\ner", "é" * 70000),
        (2, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, 0, "assistant", "<\\/turn>"),
    ]
    got = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    expected = {1: [turns[1], turns[0], turns[2]], 2: turns[3:6], None: turns[6:]}
    for conv, rows in expected.items():
        data = got[conv].formatted.encode()
        assert chat_format.read_turns(data) == [((role or "").encode(), (text or "").encode()) for _, _, role, text in rows]
        spans = [data[a : a + n] for a, n in zip(got[conv].loss_starts, got[conv].loss_lengths)]
        assert [chat_format.unescape(s).decode() for s in spans] == [text for _, _, role, text in rows if role == "assistant"]
        assert got[conv].n_turns == len(rows)
