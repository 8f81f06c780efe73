"""Removal of repeated and nearly repeated lines across a corpus.

A line's MinHash signature is taken over its five-character shingles, line by line in numpy: one
hash for each character is all that DataFrame functions could spend on it. Lines that
agree on a band of the signature are compared exactly, on the same shingles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.grouping import SKETCH_WORDS, groups_by_shared_keys
from storeledger.llm.storage import broadcast_if_small, checkpointed, stored
from storeledger.llm.text import mix

#: Of pairs with a similarity of 0.8, 99.4% agree on a band; five rows keep lines apart that only share common words.
BANDS, ROWS = 13, 5
#: Where each part of the signature looks for a hash if it has none of its own: all parts, in an order of its own.
_PROBES = np.random.default_rng(20240611).permuted(np.tile(np.arange(BANDS * ROWS), (BANDS * ROWS, 1)), axis=1)
#: Lines are worked on together until they hold so many characters, or are so many.
CHUNK_CHARS, CHUNK_LINES = 1 << 16, 1 << 12


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line with a character besides white space: ``doc_id``, ``pos``, ``line``, ``id``."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return lines.where(F.ltrim("line", F.lit(" \t\r\f\v")) != "").withColumn("id", F.xxhash64("line"))


def _chunks(*columns: Sequence[str]) -> Iterator[slice]:
    """Runs of rows that are small enough to be worked on together."""
    start = chars = 0
    for row, texts in enumerate(zip(*columns)):
        more = sum(map(len, texts))
        if row > start and (chars + more > CHUNK_CHARS or row - start == CHUNK_LINES):
            yield slice(start, row)
            start, chars = row, 0
        chars += more
    if columns[0]:
        yield slice(start, len(columns[0]))


def distinct_shingles(lines: Sequence[str]) -> np.ndarray:
    """The distinct five-character shingles of up to ``CHUNK_LINES`` lines, sorted: 12 bits for the line's number, then 52 of a hash.

    Each character starts a shingle; those at the end are filled up with spaces. No line may be empty.
    """
    codes = np.frombuffer("".join(f"{line}    " for line in lines).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    hashes = codes[:-4].copy()
    for k in range(1, 5):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += codes[k : k + len(hashes)]
    sizes = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
    line = np.repeat(np.arange(len(lines)), sizes)
    found = mix(hashes[np.arange(len(line)) + 4 * line]) >> np.uint64(12) | line.astype(np.uint64) << np.uint64(52)
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])]


def _count(shingles: np.ndarray, lines: int) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(52)).astype(np.int64), minlength=lines)


def line_signatures(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each line has, and its band keys, a row for each; no line may be empty.

    One pass gives the whole signature: the hashes are divided into equal ranges, and the smallest in each
    range is a MinHash. An empty range takes the one of another, which it looks for in a fixed order.
    """
    shingles = distinct_shingles(lines)
    line, ranges = (shingles >> np.uint64(52)).astype(np.int64), BANDS * ROWS
    place = line * ranges + ((shingles >> np.uint64(20) & np.uint64(0xFFFFFFFF)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    smallest, known = np.zeros(len(lines) * ranges, dtype=np.uint64), np.zeros(len(lines) * ranges, dtype=bool)
    smallest[place[first]], known[place[first]] = mix(shingles[first] << np.uint64(12)), True
    empty = np.flatnonzero(~known)
    for probe in _PROBES.T:
        if not len(empty):
            break
        source = empty - empty % ranges + probe[empty % ranges]
        found = known[source]
        smallest[empty[found]] = smallest[source[found]]
        empty = empty[~found]
    parts = smallest.reshape(len(lines), ROWS, BANDS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for row in range(ROWS):
        keys = mix(keys + parts[:, row])
    return np.bincount(line, minlength=len(lines)), keys.view(np.int64)


def _signatures(lines: DataFrame) -> DataFrame:
    """``id``, ``n`` (how many distinct five-character shingles it has) and the band keys of each distinct line."""
    names = ["id", "n", *(f"k{b}" for b in range(BANDS))]

    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for rows in _chunks(texts):
                n, keys = line_signatures(texts[rows])
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(n), *map(pa.array, keys.T)], names)

    signed = lines.select("id", "line").mapInArrow(run, ", ".join(f"{name} long" for name in names))
    signed = signed.groupBy("id").agg(*(F.max(name).alias(name) for name in names[1:]))
    return signed.select("id", "n", F.explode(F.array(*names[2:])).alias("key"))


def line_sketches(lines: Sequence[str]) -> np.ndarray:
    """A short sketch of each line, in which each of its shingles flips one bit: no more bits differ than shingles do."""
    shingles, bits = distinct_shingles(lines), 64 * SKETCH_WORDS
    place = (shingles >> np.uint64(52)) * np.uint64(bits) + shingles % np.uint64(bits)
    odd = np.bincount(place.astype(np.int64), minlength=bits * len(lines)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(lines), SKETCH_WORDS)


def _sketches(ids: DataFrame, lines: DataFrame) -> DataFrame:
    """``id`` and ``bits`` of the lines with these ids."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for rows in _chunks(texts):
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(line_sketches(texts[rows]).tolist(), pa.list_(pa.int64()))], ["id", "bits"])

    wanted = lines.select("id", "line").join(broadcast_if_small(ids), "id", "left_semi")
    return wanted.mapInArrow(run, "id long, bits array<long>").dropDuplicates(["id"])


def similar_lines(left: Sequence[str], right: Sequence[str], percent: int) -> np.ndarray:
    """Whether the lines of each pair have the Jaccard similarity asked for, counted on all their shingles."""
    x, y = distinct_shingles(left), distinct_shingles(right)
    both = np.concatenate([x, y])
    both.sort()
    common = _count(both[1:][both[1:] == both[:-1]], len(left))
    return 100 * common >= percent * (_count(x, len(left)) + _count(y, len(left)) - common)


def _similar(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """The pairs of line ids (``a``, ``b``) whose lines are similar."""

    def run(batches):
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            keep = [similar_lines(left[rows], right[rows], percent) for rows in _chunks(left, right)]
            yield batch.select([0, 1]).filter(pa.array(np.concatenate([np.zeros(0, dtype=bool), *keep])))

    ids = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = lines.select("id", "line").join(ids, "id", "left_semi").groupBy("id").agg(F.any_value("line").alias("line"))
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("x")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("line").alias("y")), "b"
    )
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one line of each group of equal or similar lines, and drop the others.

    ``docs`` has ``doc_id`` (unique, not NULL) and ``text``; other columns pass
    through. Two lines are linked when the Jaccard similarity of their
    five-character shingles is at least ``percent`` hundredths. Of each connected
    group the first line of the smallest doc_id stays. Lines end at ``\\n``.
    Returns the input with ``text`` replaced, and ``n_lines`` and ``n_removed`` (long)
    put last. A text that loses all its lines becomes empty. NULL stays NULL, with no
    lines; blank lines always stay.
    """
    lines = _lines(docs)
    placed = stored(lines.select("doc_id", "pos", "id"))
    similar, sketches = lambda pairs: _similar(pairs, lines, percent), lambda ids: _sketches(ids, lines)
    groups = groups_by_shared_keys(_signatures(lines), percent, similar, sketches)
    repeated = placed.groupBy("id").agg(F.min("doc_id").alias("doc"), F.count("*").alias("n"))
    repeated = repeated.join(groups.withColumnRenamed("node", "id"), "id", "left").where("n > 1 or component is not null")
    repeated = repeated.withColumn("component", F.coalesce("component", "id"))
    keepers = repeated.groupBy("component").agg(F.min("doc").alias("keeper"))
    found = placed.join(repeated.select("id", "component"), "id").join(keepers, "component")
    firsts = found.where("doc_id = keeper").groupBy("component").agg(F.min("pos").alias("first"))
    places = checkpointed(found.join(firsts, "component").where("doc_id <> keeper or pos <> first").select("doc_id", "pos"))
    dropped = broadcast_if_small(places.groupBy("doc_id").agg(F.sort_array(F.collect_list("pos")).alias("dropped")), places)
    # the kept text is put together from the runs of lines between dropped ones
    kept = F.expr(
        """array_join(flatten(zip_with(array_prepend(dropped, -1), array_append(dropped, size(parts)),
             (a, b) -> slice(parts, a + 2, b - a - 1))), '\n')"""
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"), F.split("text", "\n").alias("parts"))
    new = {
        "text": F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept),
        "n_lines": F.when(F.col("parts").isNull(), 0).otherwise(F.size("parts")).cast("long"),
        "n_removed": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
    }
    names = [*docs.columns, *(c for c in new if c not in docs.columns)]
    return rows.join(dropped, "doc_id", "left").select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in names))
