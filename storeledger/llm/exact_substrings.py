"""Removal of long strings that a corpus repeats, by ranked cover samples and suffix buckets.

Sorting every suffix of a corpus takes many times its size, so most suffixes are
settled by samples first. A cover sample is a place that the text itself picks: the
smallest hash of 32 bytes within any 200. Equal strings of 200 bytes thus have
their sample at the same place, however far apart their documents are. All strings that
share a sample form one stretch. The hash of a stretch is its rank: equal ranks
settle all its suffixes at once. Stretches with a common sample but unlike ranks lie at
the borders of repeated passages. They are cut out and split into blocks of a few suffixes,
which are ranked in the same way, and only blocks left open are ranked suffix by suffix.

A range of suffixes is kept in one long, ``place``: the first start of its stretch in the
upper half, and the range's own first and last start, counted from there, in 16 bits each.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.storage import checkpointed, stored
from storeledger.llm.text import _BYTE_CODES, _INVERSE, mix, powers, text_chunks

SAMPLE_BYTES = 32
#: Suffixes of a border that are ranked together before they are ranked one by one.
BLOCK = 8


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes, from which ``string_hashes`` takes those of substrings."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(len(data)), out=sums[1:])
    return sums


def string_hashes(sums: np.ndarray, starts: np.ndarray, lengths) -> np.ndarray:
    """Hashes of the strings of ``lengths`` bytes at ``starts``."""
    return mix((sums[starts + lengths] - sums[starts]) * powers(len(sums), _INVERSE)[starts])


def stretches(sums: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(sample hash, rank, first, last start) of each stretch of one text of at least ``length`` bytes."""
    n = len(sums) - 1
    grams = mix((sums[SAMPLE_BYTES:] - sums[:-SAMPLE_BYTES]) * powers(n - SAMPLE_BYTES + 1, _INVERSE))
    width = length - SAMPLE_BYTES + 1
    padded = np.full(-(-len(grams) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(grams)] = grams
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - length + 1
    least = np.minimum(back[:starts], ahead[width - 1 : width - 1 + starts])
    # a new stretch begins where the sample changes, also to an equal one further on
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (grams[: starts - 1] == least[:-1])]))
    last = np.append(first[1:], starts) - 1
    return least[first], string_hashes(sums, first, last - first + length), first, last


def _starts(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of the stretch, first start, last start) of each place."""
    stretch = places >> 32
    return stretch, stretch + (places >> 16 & 0xFFFF), stretch + (places & 0xFFFF)


def _stretch_rows(docs: DataFrame, length: int) -> DataFrame:
    """``sample``, ``rank``, ``doc_id``, ``place`` of each stretch."""

    def run(batches):
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                found, ids = [], batch.column(0).slice(rows.start, rows.stop - rows.start).to_numpy()
                for k in np.flatnonzero(np.diff(offsets) >= length):
                    sample, rank, first, last = stretches(prefix_sums(data[offsets[k] : offsets[k + 1]]), length)
                    found.append((sample.view(np.int64), rank.view(np.int64), np.full(len(sample), ids[k]), first << 32 | last - first))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*found)], ["sample", "rank", "doc_id", "place"]
                    )

    return docs.mapInArrow(run, "sample long, rank long, doc_id long, place long")


def _ranked(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ranges of suffixes into (those of a repeated rank, those left open), as ``doc_id``, ``place``.

    Left open are the ranks that share their sample with others. Each stands there once, through its first copy.
    Most samples occur once, so they are dropped before ranks are compared. Counts are stored before they
    are joined, as Spark splits a frequent sample's rows only in a join that shares no stage with the count.
    """
    met = checkpointed(rows.groupBy("sample").agg(F.count("*").alias("n")).where("n > 1").select("sample"))
    rows = stored(rows.join(met, "sample"))
    ranks = rows.groupBy("sample", "rank").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("place", "doc_id").alias("place")
    )
    ranks = checkpointed(ranks)
    settled = rows.join(ranks.where("n > 1").select("sample", "rank"), ["sample", "rank"]).select("doc_id", "place")
    shared = checkpointed(ranks.groupBy("sample").agg(F.count("*").alias("ranks")).where("ranks > 1").select("sample"))
    return settled, ranks.join(shared, "sample").select("doc_id", "place")


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """Cut the stretches listed in ``places`` out of their texts; ``sample`` counts from the start of ``piece``."""

    def run(batches):
        for batch in batches:
            for doc, text, places in zip(*batch.columns):
                data, places = text.as_buffer(), places.values.to_numpy()
                sums = prefix_sums(np.frombuffer(data, dtype=np.uint8))
                for k in range(0, len(places), 4096):
                    some = places[k : k + 4096]
                    first, _, last = _starts(some)
                    grams = first[:, None] + np.arange(length - SAMPLE_BYTES + 1)
                    sample = string_hashes(sums, grams.ravel(), SAMPLE_BYTES).reshape(grams.shape).argmin(axis=1)
                    cut = [data[a : b + length].to_pybytes() for a, b in zip(first.tolist(), last.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), doc.as_py())), pa.array(some), pa.array(sample), pa.array(cut, pa.binary())],
                        ["doc_id", "place", "sample", "piece"],
                    )

    return texts.select("doc_id", "text", "places").mapInArrow(run, "doc_id long, place long, sample long, piece binary")


def _block_rows(pieces: DataFrame, length: int, block: int) -> DataFrame:
    """``sample``, ``rank``, ``doc_id``, ``place`` of each block of suffixes in the places of ``pieces``.

    Blocks are counted from the sample, so equal strings lie in equal blocks. What all strings of a
    full block have in common takes the part of the sample.
    """

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, place, sample = (batch.column(k).to_numpy() for k in range(3))
            texts = batch.column(3).cast(pa.large_binary())
            at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts)]
            sums = prefix_sums(np.frombuffer(texts.buffers()[2], dtype=np.uint8))
            low, high = place >> 16 & 0xFFFF, place & 0xFFFF
            nearest, blocks = (sample - high) // block, (sample - low) // block - (sample - high) // block + 1
            row = np.repeat(np.arange(len(place)), blocks)
            number = nearest[row] + np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            latest = sample[row] - number * block
            first, last = np.maximum(low[row], latest - block + 1), np.minimum(high[row], latest)
            common = string_hashes(sums, at[row] + latest, length - block + 1)
            whole = string_hashes(sums, at[row] + first, last - first + length)
            # strings are alike only at the same distance from their sample
            common, whole = mix(common + number.astype(np.uint64)), mix(whole + (sample[row] - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(common.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc[row]),
                 pa.array(place[row] >> 32 << 32 | first << 16 | last)],
                ["sample", "rank", "doc_id", "place"],
            )

    return pieces.select("doc_id", "place", "sample", "piece").mapInArrow(run, "sample long, rank long, doc_id long, place long")


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. ``length`` lies
    between 40 and 65,000. Strings are judged on the input and never cross documents. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept`` (binary) and ``kept_sha256``.
    NULL reads as empty; empty and short texts stay as they are. Rows with a NULL doc_id are left out.
    """
    if not SAMPLE_BYTES + BLOCK <= length <= 65_000:
        raise ValueError("length must lie between 40 and 65,000")
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    settled, borders = _ranked(_stretch_rows(docs, length))
    borders = borders.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    pieces = checkpointed(_pieces(docs.join(borders, "doc_id"), length))
    in_blocks, borders = _ranked(_block_rows(pieces, length, BLOCK))
    stretch = F.shiftright("place", 32).alias("stretch")
    open_pieces = pieces.select("doc_id", stretch, "sample", "piece").join(borders.select("doc_id", stretch, "place"), ["doc_id", "stretch"])
    single, _ = _ranked(_block_rows(open_pieces, length, 1))
    marks = settled.union(in_blocks).union(single).groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def cut(batches):
        for batch in batches:
            out = []
            for text, places in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer() if text.is_valid else b"", dtype=np.uint8)
                gone = np.zeros(len(data) + 1, dtype=np.int32)
                if places.is_valid:
                    _, first, last = _starts(places.values.to_numpy())
                    np.add.at(gone, first, 1)
                    np.add.at(gone, last + length, -1)
                gone = np.cumsum(gone)[:-1] > 0
                kept = data[~gone].tobytes()
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                out.append((len(data), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out)) if out else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return docs.join(marks, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
