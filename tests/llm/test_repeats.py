"""Removed repeats against a plain count of every window."""

import random
import re
from collections import Counter

import pytest

from caseledger.llm import repeats

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_repeats(texts, window):
    split = [WORD.findall(text or "") for text in texts]
    runs = Counter(tuple(words[i : i + window]) for words in split for i in range(len(words) - window + 1))
    rows = []
    for number, words in enumerate(split):
        gone = {i + k for i in range(len(words) - window + 1) if runs[tuple(words[i : i + window])] > 1 for k in range(window)}
        rows.append((number, len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)))
    return rows


def found(spark, texts, window, partitions=4):
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, kept string").repartition(partitions)
    return sorted(map(tuple, repeats.remove_repeats(rows, window).collect()))


@pytest.mark.parametrize("window", [35, 6, 1])
def test_passages_anywhere(spark, monkeypatch, window):
    """Copies at a text's start, middle and end, overlapping themselves, one word too short, over many parts."""
    monkeypatch.setattr(repeats, "PART_BYTES", 3000)
    deal = random.Random(window)
    word = lambda: deal.choice(["é", "the", "日本", "x\xa0y", "of"]) + str(deal.randrange(10**6))
    passages = [[word() for _ in range(deal.choice([window - 1, window, window + 1, 3 * window]))] for _ in range(8)]
    texts = [None, "", " \t\n", "one", "go " * (window + 2), "go " * (window - 1)]
    for _ in range(60):
        words = [word() for _ in range(deal.randrange(2 * window))]
        for passage in deal.sample(passages, deal.randrange(3)):
            at = deal.choice([0, len(words), deal.randrange(len(words) + 1)])
            words[at:at] = passage
        texts.append(deal.choice(["", "\n"]) + "".join(w + deal.choice([" ", "  ", "\n", "\t\x0b"]) for w in words))
    texts += texts[-3:]
    assert found(spark, texts, window) == plain_repeats(texts, window)


def test_no_documents_and_long_words(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE", 64)
    assert found(spark, [], 3) == []
    texts = ["a" * 500 + " b c d", "b c d " + "a" * 499, "a" * 500 + " b c e"]
    assert found(spark, texts, 3) == plain_repeats(texts, 3)
