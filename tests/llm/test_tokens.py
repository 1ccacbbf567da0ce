"""Token counts and packed sequences against the tokenizers' own encoding of whole texts."""

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseledger.llm import packing, token_counts
from caseledger.llm.batches import file_bytes
from caseledger.llm.packing import WordIds, in_buckets, pack_documents, packed_documents, piece_lengths, write_buckets
from caseledger.llm.token_counts import PieceCounts, count_tokens

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
counts, words = PieceCounts(file_bytes(PIECES, "")), WordIds(file_bytes(BYTES, ""))

TEXTS = [None, "", " ", "one", "a  b", "a b " * 4000, "it's\n\n  over, <s>now</s>!", "<|endoftext|> x <|endoftext|>", "日本 語▁x", "a b"]
PARTS = st.lists(st.sampled_from(["a", "It", "'s", ".", ",", "\n", " ", "  ", "é", "日", "7", "\t", "▁", "\xa0", "\u3000", "<|endoftext|>", "<s>"]), max_size=14)


@settings(max_examples=300, deadline=None)
@given(PARTS.map("".join))
def test_any_text_is_encoded_as_by_the_libraries(text):
    assert counts.of_text(text) == len(counts.library.encode(text))
    assert words.of_text(text) == words.encode(text)


def test_white_space_after_a_line_break_stays_together():
    for text in ["x a\n\xa0 b", "x a\n\n b", "x a\n\tb", "x a\n", "x \n\xa0", "x a\nb\n\xa0c d"]:
        assert words.of_text(text) == words.encode(text), text


@pytest.mark.parametrize("known", [counts, words])
def test_little_is_remembered_of_texts_without_spaces(known):
    known.forget()
    for number in range(500):
        known.of_text(f"{number}日本語" * 300)
    assert len(known) < 5 and known.held < 1000
    for number in [*range(2000)] * 2:
        known.of_text(f"a word{number} again")
    assert len(known) > 1000
    known.forget()
    assert not known and not known.held


def test_remembered_words_are_bounded_by_bytes(monkeypatch):
    for module, known in ((packing, words), (token_counts, counts)):
        monkeypatch.setattr(module, "REMEMBERED", 20_000)
        for number in range(3000):
            known.of_text(f"a w{number}x")
            assert known.held < 21_000


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(token_counts, "PART", 4)
    for text in ["three words ", "three words", "three ", "three  ", "three   words   ", " three words here ", "three"]:
        assert counts.of_text(text) == len(counts.library.encode(text)), text


def documents(spark):
    """Texts with a null and a repeated row; ``n_tokens`` is a column that clashes with a result's name."""
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, "one", "x"), (None, "one", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_of_whole_texts(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = count_tokens(documents(spark), PIECES).collect()
    expected = [len(library.encode(text or "")) for text in [*TEXTS, "one", "one"]]
    assert [row.n_tokens for row in got] == expected
    assert count_tokens(documents(spark).limit(0), PIECES).count() == 0


def test_pieces_rebuild_every_document(spark, tmp_path):
    library = Tokenizer.from_file(BYTES)
    sequences = pack_documents(documents(spark), BYTES, longest=64)
    write_buckets(sequences, str(tmp_path / "buckets"))
    rows = spark.read.parquet(str(tmp_path / "buckets")).collect()
    assert all(row.length & (row.length - 1) == 0 and row.length <= 64 for row in rows)
    for number, text in enumerate(TEXTS):
        pieces = sorted({(row.start, row.ids) for row in rows if row.doc_id == number})
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
    assert pack_documents(documents(spark).limit(0), BYTES).count() == 0


def test_sequences_are_read_from_buckets_of_one_length(spark, sf001):
    sequences = pack_documents(documents(spark), BYTES, longest=64)
    got = in_buckets(sequences)
    assert got.schema == sequences.schema and sorted(map(str, got.collect())) == sorted(map(str, sequences.collect()))
    assert in_buckets(sequences.limit(0)).count() == 0
    rows = packed_documents(spark, sf001).select("length", "_metadata.file_path").distinct().collect()
    assert len({row.length for row in rows}) == 11 and all(f"/length={row.length}/" in row.file_path for row in rows)


def test_lengths_are_powers_of_two():
    assert piece_lengths(2 * 16 + 11, 16) == [16, 16, 8, 2, 1]
    assert piece_lengths(0, 16) == []
