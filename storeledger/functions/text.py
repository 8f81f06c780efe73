"""String cleaning expressions, all JVM-side (no Python UDFs).

Trimming removes leading and trailing spaces only, so tab-ended values stay
visible to the data tests.  Title case follows the SQL ``initcap`` rule: inside
each maximal run of letters and digits the first character is upper-cased and
the rest lower-cased; every other character is kept, so ``o'brann-tei`` becomes
``O'Brann-Tei``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters/digits, or a run of anything else.  Concatenating all runs
# gives back the input, so only the casing changes.
_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_WORD_START = r"^[\p{L}\p{N}]"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters (tabs are kept)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def title_case(col: Column | str) -> Column:
    """Upper-case the first character of every letter/digit run, lower-case the rest."""
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(_WORD_START),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
