"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random

import pytest

from storeledger.llm import spelling
from storeledger.llm.spelling import PositionIndex, spelling_forms, word_counts


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def made_up_words(n: int, seed: int) -> dict[str, int]:
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 8))): draw.choice((1, 2, 3, 4, 8, 16, 40)) for _ in range(n)}
    return words | {"a" * 3000: 5, "a" * 1500 + "b" + "a" * 1499: 1}


def test_index_equals_pairwise_comparison():
    words = list(made_up_words(300, 1))
    index = PositionIndex(words)
    for word in words + ["zz", ""]:
        for found, size in zip(index.one_apart(word), (-1, 0, 1)):
            assert {w for k, w in enumerate(words) if found >> k & 1} == {w for w in words if len(w) == len(word) + size and one_apart(w, word)}


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 7])
def test_forms_equal_pairwise_comparison(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    counts = made_up_words(400, 2)
    expected = {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(w, word)]
        top = min(near, key=lambda w: (-counts[w], w), default=None)
        expected[word] = (len(near), top if near and counts[top] >= 2 * n else None)

    def root(word):
        while expected[word][1]:
            word = expected[word][1]
        return word

    rows = [(w, n, 0, "x") for w, n in counts.items()] + [(None, 5, 0, "x"), ("none", None, 0, "x")]
    found = spelling_forms(spark.createDataFrame(rows, "word string, n long, block int, half string").repartition(4)).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == {
        w: (counts[w], near, form, counts.get(form), root(w)) for w, (near, form) in expected.items()
    }


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Maßen maßen, MASSEN Élan élan", "maßen" + " x" * 50000 + " maßen", None, "", "élan×élan"]
    found = word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), min_length=4, min_count=2).collect()
    assert {r.word: r.n for r in found} == {"maßen": 4}


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
