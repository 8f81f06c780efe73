"""Spelling variants in the vocabulary of a corpus: words that differ by one letter from a commoner one.

A bit-sliced index holds, for each position and letter, the set of words with that letter there,
as the bits of one integer. A word is looked up letter by letter: sets of words that match so far, or
match but for one replaced, missing or added letter, are brought forward together with a few
AND and OR operations over all words of the index.

Two words one letter apart share at least half of the shorter one, at the start or at the end. Each
index therefore covers the words with one such half, and big ones are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.storage import broadcast_if_small, checkpointed

#: Words are maximal runs of these characters.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Most words in one index; a shared half with more words is split into several.
BLOCK_WORDS = 1 << 14


class PositionIndex:
    """Sets of words by letter and position, and by length; bit k stands for the k-th word."""

    def __init__(self, words: Sequence[str]):
        self.all = (1 << len(words)) - 1
        self.letters: dict[tuple[int, str], int] = {}
        self.lengths: dict[int, int] = {}
        for k, word in enumerate(words):
            for place in enumerate(word):
                self.letters[place] = self.letters.get(place, 0) | 1 << k
            self.lengths[len(word)] = self.lengths.get(len(word), 0) | 1 << k

    def one_apart(self, word: str) -> tuple[int, int, int]:
        """The words that equal ``word`` but for one letter less, one other letter, and one letter more."""
        equal, less, other, more = self.all, 0, 0, 0
        for k, letter in enumerate(word):
            here = self.letters.get((k, letter), 0)
            less = less & self.letters.get((k - 1, letter), 0) | equal
            other = other & here | equal & ~here
            more = (more | equal) & self.letters.get((k + 1, letter), 0)
            equal &= here
        sizes = (self.lengths.get(len(word) + d, 0) for d in (-1, 0, 1))
        return tuple(found & size for found, size in zip((less, other, more | equal), sizes))


def word_counts(texts: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all of ``text``; only A-Z are lower-cased."""
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = runs.where(F.length("word") >= min_length).groupBy(lower.alias("word")).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _near_in_block(rows: list[tuple]) -> Iterator[tuple[str, int, str, int]]:
    """(word, number of near words, the commonest of them, its count) for the words of one index that have any.

    Rows are (short, at_end, half, block, word, n, indexed), commonest words first.
    """
    short, at_end, half = rows[0][0], rows[0][1], len(rows[0][2])
    known = [(row[4], row[5]) for row in rows if row[6]]
    index = PositionIndex([word for word, _ in known])
    starts: dict[str, int] = {}
    if at_end:  # words that share their start as well have met there
        for k, (word, _) in enumerate(known):
            starts[word[:half]] = starts.get(word[:half], 0) | 1 << k
    for row in rows:
        word = row[4]
        less, other, more = index.one_apart(word)
        near = (other | more if len(word) == short else less) & ~starts.get(word[:half], 0)
        if near:
            yield word, near.bit_count(), *known[(near & -near).bit_length() - 1]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: list[tuple] = []
    names = ["word", "n_near", "near", "near_n"]
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64()) * 2)], names)
    for _, block in groupby(rows, key=lambda row: row[:4]):
        block = list(block)
        if len(block) > 1:
            found.extend(_near_in_block(block))
        if len(found) > 10000:
            yield pack()
            found.clear()
    if found:
        yield pack()


def spelling_forms(words: DataFrame) -> DataFrame:
    """Lead each word to the commoner word that it is likely a variant of.

    ``words`` has ``word`` (unique) and ``n``; other columns are ignored, and so are rows with a NULL in either.
    Two words are near if one inserted, deleted or replaced letter turns one into the other. Returns ``word``,
    ``n``, ``n_near`` (how many near words it has), ``form`` and ``form_n`` (the near word with the
    largest ``n``, the first in code-point order among equals, if that is at least twice the word's own;
    else NULL) and ``root`` (where following forms ends: the word itself if it has none). No words give no rows.
    """
    words = checkpointed(words.where("word is not null and n is not null").select("word", "n"))
    # pairs of words meet by the length of the shorter one and half of its letters, counted from either end
    halves = ", ".join(
        f"struct({short} as short, {at_end} as at_end, {side}(word, int(({short}) div 2)) as half)"
        for short in ("length(word)", "length(word) - 1")
        for at_end, side in (("false", "left"), ("true", "right"))
    )
    keyed = words.select("word", "n", F.expr(f"inline(array({halves}))"))
    key = ["short", "at_end", "half"]
    big = keyed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks")).where("blocks > 1")
    cut = keyed.join(broadcast_if_small(checkpointed(big)), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cut = cut.select(*key, "block", "word", "n", (F.pmod(F.xxhash64("word"), F.col("blocks")) == F.col("block")).alias("indexed"))
    cut = cut.repartition(*key, "block").sortWithinPartitions(*key, "block", F.desc("n"), "word")
    near = cut.mapInArrow(_near_words, "word string, n_near long, near string, near_n long")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top"))
    common = -F.col("top.n") >= 2 * F.col("n")
    found = checkpointed(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("top.near")).alias("form"), F.when(common, -F.col("top.n")).alias("form_n")
    ))

    roots, moving = found.where("form is not null").select("word", F.col("form").alias("root")), True
    while moving:  # each pass doubles the number of forms followed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moving = bool(roots.where("moved").take(1))
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
