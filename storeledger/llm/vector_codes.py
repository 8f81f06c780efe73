"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry keeps a list of the others, nearest
first. A search walks the list of its best entry so far, moves to the list of any entry
that is nearer to the query, skips entries it has seen, and ends where the list gets further
than twice the best distance: nothing beyond can be nearer. Spark passes over the vectors once
for each round of training; only sums for each entry reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are rounded down to this fraction of one.
SCALE = 4096
#: Scaled components are kept within this bound, so that squared distances fit into 64 bits.
LARGEST = 1 << 27


def nearest_entries(queries: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nearest row of ``book``, the first of equally near ones, and its squared distance."""
    between = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    gaps = np.take_along_axis(between, lists, axis=1)
    best = np.zeros(len(queries), dtype=np.int64)
    distance = ((queries - book[0]) ** 2).sum(axis=1)
    place = np.zeros(len(queries), dtype=np.int64)
    seen = np.zeros((len(queries), len(book)), dtype=bool)
    seen[:, 0] = True
    searching = np.arange(len(queries))
    while True:
        searching = searching[place[searching] < len(book)]
        # a squared gap over four times the squared distance is a gap over twice the distance
        searching = searching[gaps[best[searching], place[searching]] <= 4 * distance[searching]]
        if not len(searching):
            return best, distance
        entry = lists[best[searching], place[searching]]
        place[searching] += 1
        fresh = ~seen[searching, entry]
        rows, entry = searching[fresh], entry[fresh]
        seen[rows, entry] = True
        tried = ((queries[rows] - book[entry]) ** 2).sum(axis=1)
        nearer = (tried < distance[rows]) | ((tried == distance[rows]) & (entry < best[rows]))
        rows = rows[nearer]
        best[rows], distance[rows], place[rows] = entry[nearer], tried[nearer], 0


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled whole-number components by vector, part and position; the last part is filled up with zeros."""
    lists = vectors.cast(pa.large_list(pa.float64()))
    flat = np.asarray(lists.flatten()).reshape(len(lists), -1)
    scaled = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(scaled, ((0, 0), (0, -scaled.shape[1] % parts))).reshape(len(lists), parts, -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` holds numbers only and is as long as that of the smallest ``vec_id``."""
    whole = vectors.where("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    first = whole.where("vec_id is not null").orderBy("vec_id", "embedding").select(F.size("embedding")).first()
    return whole.where(F.size("embedding") == first[0]) if first else whole.limit(0)


def trained_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks for ``parts`` equal parts of the vectors, as whole numbers by part, entry and position.

    ``vectors`` is what ``usable_vectors`` returns. The codebooks start as the vectors with the smallest ids.
    In each round every entry moves to the mean of the parts nearest to it, rounded down;
    an entry without any stays. Fewer vectors than ``entries`` give as many entries; none give no entry.
    """
    rows = vectors.where("vec_id is not null").orderBy("vec_id", "embedding").select("embedding").limit(entries).toArrow()
    if not rows.num_rows:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    books = _parts(rows.column(0).combine_chunks(), parts).swapaxes(0, 1).copy()

    def totals(batches):
        total, n = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            pieces = _parts(batch.column(0), parts)
            for part, book in enumerate(books):
                entry, _ = nearest_entries(pieces[:, part], book)
                np.add.at(total[part], entry, pieces[:, part])
                n[part] += np.bincount(entry, minlength=len(book))
        slots = np.flatnonzero(np.repeat(n.ravel(), books.shape[2]))
        members = np.repeat(n.ravel(), books.shape[2])
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots]), pa.array(members[slots])], ["slot", "total", "n"])

    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(totals, "slot long, total long, n long")
        means = books.ravel().copy()
        for slot, total, n in sums.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect():
            means[slot] = int(total) // n
        books = means.reshape(books.shape)
    return books


def coded_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (binary, the entry's number for each part) and ``error`` (summed squared distances).

    ``vectors`` is what ``usable_vectors`` returns; repeated rows are coded each, other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            pieces = _parts(batch.column(2), len(books))
            code, error = np.zeros(pieces.shape[:2], dtype=np.uint8), np.zeros(len(pieces), dtype=np.int64)
            for part, book in enumerate(books):
                code[:, part], distance = nearest_entries(pieces[:, part], book)
                error += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)], ["vec_id", "label", "code", "error"]
            )

    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, "vec_id long, label int, code binary, error long")
