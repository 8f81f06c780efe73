"""Similarity join of texts on their word shingles, by parity sketches.

Each shingle flips one bit of a wide sketch that is cut into parts; bits that are
flipped twice cancel. Two sets with a symmetric difference of d shingles thus
differ in at most d parts. A part is kept as the XOR of one random word for each
of its set bits. All sets of one size band have equally many parts, more than
any allowed d, so two similar sets agree on a known number of parts, and
the d + 1 first parts of each, in an order that both share, have one in common.
Fuller parts come first, as they are seldom equal by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.grouping import SKETCH_WORDS, groups_by_shared_keys
from storeledger.llm.storage import broadcast_if_small, checkpointed
from storeledger.llm.text import LOWER, mix, row_slices, text_chunks, windows, words


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words has one shingle."""
    for rows, data, offsets in text_chunks(batch):
        hashes, at = words(LOWER[data], offsets)
        shingles = windows(hashes, size)
        for k in range(rows.stop - rows.start):
            n = at[k + 1] - at[k]
            if n >= size:
                yield np.unique(shingles[at[k] : at[k + 1] - size + 1])
            elif n:
                yield windows(hashes[at[k] : at[k + 1]], n) ^ np.uint64(n)
            else:
                yield np.zeros(0, dtype=np.uint64)


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The sketch parts by which a set meets every set of at least ``percent`` similarity."""
    n = len(shingles)
    if not n:
        return np.zeros(0, dtype=np.uint64)
    most = n * (100 - percent) // percent  # shingles that a similar set can differ in
    band = n.bit_length()
    bands = [band, band + 1] if (n * 100 // percent).bit_length() > band else [band]
    codes, out = mix(shingles + np.uint64(1)), []
    for b in bands:
        allowed = ((1 << b) - 1) * (100 - percent) // percent
        parts = allowed + 1 + allowed // 4
        part = (shingles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        used, first, held = np.unique(part[order], return_index=True, return_counts=True)
        words_, counts = np.zeros(parts, dtype=np.uint64), np.zeros(parts, dtype=np.int64)
        words_[used], counts[used] = np.bitwise_xor.reduceat(codes[order], first), held
        keys = mix(words_ ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(b << 40)))
        out.append(keys[np.lexsort((keys, -counts))[: most + 1]])
    return np.concatenate(out)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A short sketch, in which each shingle flips one bit: no more bits differ than shingles do."""
    odd = np.bincount((mix(shingles) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _features(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def run(batches):
        for batch in row_slices(batches):
            n, low, high, keys, bits = [], [], [], [], []
            for s in shingle_sets(batch, size):
                n.append(len(s))
                low.append(int(np.add.reduce(mix(s ^ np.uint64(0x5BD1E995))).view(np.int64)) if len(s) else 0)
                high.append(int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0)
                keys.append(sketch_keys(s, percent).view(np.int64))
                bits.append(parity_bits(s))
            ends = np.cumsum([0, *map(len, keys)])
            flat = np.concatenate([np.zeros(0, dtype=np.int64), *keys])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "low", "high", "keys", "bits"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, low long, high long, keys array<long>, bits array<long>"
    )


def _similar(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose texts' shingle sets are similar enough, counted exactly."""

    def sets(batches):
        for batch in row_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch, size)], pa.binary())], ["id", "items"]
            )

    def verify(batches):
        for batch in batches:
            a, b = (batch.column(k) for k in (2, 3))
            keep = []
            for k in range(batch.num_rows):
                x, y = (np.frombuffer(c[k].as_buffer(), dtype=np.uint64) for c in (a, b))
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    ids = broadcast_if_small(ids)
    items = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(sets, "id long, items binary")
    left = items.select(F.col("id").alias("a"), F.col("items").alias("x"))
    right = items.select(F.col("id").alias("b"), F.col("items").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def similarity_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by a shingle Jaccard similarity of at least ``percent`` hundredths.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. A-Z
    are lower-cased. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest doc_id reachable by links. A NULL, empty or blank text has no
    shingles and is linked with nothing. Rows with a NULL doc_id are left out.

    Texts with equal sets are one class from the start, so copies are never paired.
    """
    docs = docs.where("doc_id is not null")
    features = checkpointed(_features(docs, size, percent))
    classes = (
        features.where("n_shingles > 0")
        .groupBy("n_shingles", "low", "high")
        .agg(F.min("doc_id").alias("id"), F.any_value("keys").alias("keys"), F.any_value("bits").alias("bits"))
    )
    keyed = classes.select("id", F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    groups = groups_by_shared_keys(keyed, percent, lambda pairs: _similar(pairs, docs, size, percent), lambda _: classes.select("id", "bits"))
    classes = classes.select("n_shingles", "low", "high", "id").join(
        groups.withColumnRenamed("node", "id"), "id", "left"
    ).select("n_shingles", "low", "high", F.coalesce("component", "id").alias("component"))
    return features.join(classes, ["n_shingles", "low", "high"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
