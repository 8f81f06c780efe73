"""Core operators against plain-Python versions on generated rows (fixed seed)."""

from __future__ import annotations

import datetime as dt
import random
import re

from storeledger.functions import title_case
from storeledger.operators.dedup import dedup_keep_first

from conftest import canonical_rows

# Letters (some accented), digits, punctuation, spaces and tabs.
ALPHABET = "abcXYZéÅß019 '-&/\t."


def python_title_case(text: str | None) -> str | None:
    if text is None:
        return None
    runs = re.findall(r"[^\W_]+|[\W_]+", text)
    return "".join(r[0].upper() + r[1:].lower() if r[0].isalnum() else r for r in runs)


def test_title_case_matches_python(spark):
    rng = random.Random(7)
    values = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", title_case("s").alias("t")).collect()}
    assert got == {i: python_title_case(v) for i, v in enumerate(values)}


def python_keep_first(rows: list[tuple]) -> list[tuple]:
    """Per key (column 0): greatest date (column 1), NULL first; ties by the other columns, NULLs last."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)

    def rank(row):
        date = row[1]
        return (0 if date is None else 1, -(date.toordinal() if date else 0), *[(v is None, v) for v in row[2:]])

    return [min(group, key=rank) for group in groups.values()]


def test_dedup_matches_python(spark):
    rng = random.Random(11)
    keys = ["A", " A", "B", "b", None, "C"]
    rows = []
    for _ in range(600):
        rows.append(
            (
                rng.choice(keys),
                rng.choice([None, dt.date(2024, 1, rng.randint(1, 5))]),
                rng.choice([None, "x", "y", "Y"]),
                rng.choice([None, 1, 2, 3]),
            )
        )
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "k string, d date, s string, n int")
    got = dedup_keep_first(df.repartition(5), ["k"], "d").collect()
    assert canonical_rows(got) == canonical_rows(python_keep_first(rows))


def test_rounded_ratios_match_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from pyspark.sql import functions as F

    from storeledger.functions import guarded_ratio, nullable_ratio

    rng = random.Random(5)
    pairs = []
    for _ in range(500):
        num = Decimal(rng.randint(-10**9, 10**9)) / 100
        den = Decimal(rng.choice([0, rng.randint(-10**7, 10**7), rng.randint(1, 400)])) / 100
        pairs.append((num, den))
    pairs += [(Decimal("1.25"), Decimal("10.00")), (Decimal("-1.25"), Decimal("10.00")), (Decimal("1"), Decimal("8"))]
    df = spark.createDataFrame(pairs, "n decimal(18,2), d decimal(18,2)")
    got = df.select(
        "n", "d", guarded_ratio(F.col("n"), F.col("d"), 4).alias("g"), nullable_ratio(F.col("n"), F.col("d"), 2).alias("v")
    ).collect()
    for r in got:
        exact = r.n / r.d if r.d != 0 else None
        expected_g = exact.quantize(Decimal("0.0001"), ROUND_HALF_UP) if r.d > 0 else Decimal("0.0000")
        expected_v = exact.quantize(Decimal("0.01"), ROUND_HALF_UP) if r.d != 0 else None
        assert r.g == expected_g, (r.n, r.d)
        assert r.v == expected_v, (r.n, r.d)
