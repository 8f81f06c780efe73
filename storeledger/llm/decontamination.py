"""Passages of a test set inside a corpus, found by spaced seeds, in DataFrame functions only.

A seed hashes some words of a short stretch and skips the others, so a changed word
under a skipped place doesn't hide a match. The masks below together hit every
stretch of 13 words in which at most two differ. Around each hit the words of both
texts are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.storage import checkpointed

#: Word places that each seed reads; any two changed words of ``WINDOW`` leave one seed whole.
MASKS = ((0, 1, 2, 3, 5, 6, 7), (0, 1, 4, 6, 7, 8, 9), (0, 1, 3, 4, 7, 9, 10))
WINDOW, CHANGED = 13, 2
#: Items below this number of words are everyday phrases and are not searched for.
SHORTEST = 5
#: Seeds of the test set are broadcast up to this number (16 bytes each), and joined by a shuffle beyond.
BROADCAST_SEEDS = 2_000_000


def _words(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def _seeds(table: DataFrame, key: str) -> DataFrame:
    """``key``, ``pos`` and ``seed`` for each mask at each place of the text at which it fits."""
    words = table.select(key, _words(F.col("text")).alias("w"))
    shortest = min(mask[-1] for mask in MASKS)
    spots = F.expr(f"if(size(w) >= {WINDOW}, sequence(0, size(w) - {shortest + 1}), array())")
    seeds = [
        F.when(
            F.col("pos") + mask[-1] < F.size("w"),
            F.xxhash64(F.lit(k), *(F.get("w", F.col("pos") + o) for o in mask)),
        )
        for k, mask in enumerate(MASKS)
    ]
    found = words.select(key, "w", F.explode(spots).alias("pos")).select(key, "pos", F.explode(F.array(*seeds)).alias("seed"))
    return found.where("seed is not null")


def _whole_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents that hold all words of an item too short for the seeds, in order; None if there is no such item."""
    short = items.where(f"size(t) >= {SHORTEST} and size(t) < {WINDOW}").select("item_id", F.size("t").alias("n"), F.xxhash64("t").alias("seed"))
    lengths = sorted(r.n for r in short.select("n").distinct().collect())
    if not lengths:
        return None
    words = docs.select("doc_id", _words(F.col("text")).alias("w")).where(F.size("w") >= lengths[0])
    spots = words.select("doc_id", "w", F.explode(F.expr(f"sequence(0, size(w) - {lengths[0]})")).alias("pos"))
    tried = F.array(*(F.struct(F.lit(n).alias("n"), F.xxhash64(F.slice("w", F.col("pos") + 1, n)).alias("seed")) for n in lengths))
    hits = spots.select("doc_id", "pos", F.inline(tried)).join(short, ["n", "seed"])
    return hits.groupBy("doc_id", "item_id").agg(F.count_distinct("pos").alias("n_windows"), F.min("pos").cast("long").alias("first_word"))


def leaked_passages(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """Documents that hold a passage of a test item, with up to two of 13 words replaced.

    ``docs`` has ``doc_id`` and ``text``, ``tests`` has ``item_id`` and ``text``; other
    columns are ignored. Words are runs of letters and digits, in any case. Returns
    ``doc_id``, ``item_id``, ``n_windows`` (long; windows of 13 words of the item that
    the document repeats in place) and ``first_word`` (long; where the first of
    them starts in the document, from 0). An item of 5 to 12 words is found where a document holds all of them
    unchanged; ``n_windows`` then counts these places. Shorter items, empty and NULL texts match
    nothing. A repeated item or document is reported under each id.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    tests = tests.where("item_id is not null").select("item_id", "text")
    known = _seeds(tests, "item_id").withColumnRenamed("pos", "at").distinct()
    if known.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    hits = _seeds(docs, "doc_id").join(known, "seed")
    hits = checkpointed(hits.select("doc_id", "item_id", (F.col("pos") - F.col("at")).alias("shift")).distinct())

    items = tests.select("item_id", _words(F.col("text")).alias("t"))
    texts = docs.join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    both = hits.join(texts.select("doc_id", _words(F.col("text")).alias("w")), "doc_id").join(items, "item_id")
    overlap = both.withColumn("start", F.greatest(F.lit(0), -F.col("shift"))).withColumn(
        "n", F.expr("least(size(t), size(w) - shift) - start")
    ).where(f"n >= {WINDOW}")
    same = overlap.withColumn(
        "same", F.expr("zip_with(slice(t, start + 1, n), slice(w, start + shift + 1, n), (a, b) -> int(a = b))")
    )
    found = same.withColumn(
        "found",
        F.expr(
            f"""filter(sequence(0, n - {WINDOW}), k ->
                  aggregate(slice(same, k + 1, {WINDOW}), 0, (s, x) -> s + x) >= {WINDOW - CHANGED})"""
        ),
    ).where("size(found) > 0")
    found = found.groupBy("doc_id", "item_id").agg(
        F.sum(F.size("found")).cast("long").alias("n_windows"),
        F.min(F.expr("found[0] + start + shift")).cast("long").alias("first_word"),
    )
    whole = _whole_items(docs, items)
    return found.union(whole) if whole else found
