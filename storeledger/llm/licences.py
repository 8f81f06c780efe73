"""Licence texts and notices in a corpus, by digests of their normalised wording, in DataFrame functions only."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as one.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "organisation": "organization", "favour": "favor", "acknowledgement": "acknowledgment", "judgement": "judgment",
    "merchantibility": "merchantability", "non infringement": "noninfringement", "copyright owner": "copyright holder",
    "per cent": "percent", "https": "http", "whilst": "while", "fulfil": "fulfill", "noncommercial": "non commercial",
}

#: Wordings that name a party; whoever it is, the licence is the same.
PARTIES = {
    r"neither the names? of .{1,150}? nor the names? of .{0,40}?contributors": "neither the name of x nor the names of its contributors",
    r"provided by .{1,150}? as is and": "provided by x as is and",
    r"as is and .{1,150}? disclaims? all": "as is and x disclaims all",
    r"in no event shall .{1,150}? be liable": "in no event shall x be liable",
}

#: Short notices; the full texts are the files of ``licence_texts``.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("reserved", "All rights reserved."),
]

#: A line that says who has the copyright: a year, a sign or a name follows the word. Licences themselves
#: speak of copyright holders, notices or laws, also at the start of a line.
_COPYRIGHT = (
    r"(?m)^[^\w\n]*(?:(?i:copyright)[^\w\n]*(?:(?i:by|c)\b[^\w\n]*)?(?:\d{4}|(?i:yyyy|year)\b)|(?i:copyright\s*(?:\(c\)|©))|©|(?i:\(c\)\s*(?:copyright|\d{4}))"
    r"|Copyright (?:by )?(?!(?i:holder|owner|notice|licen[cs]e|law|and|or|interest|disclaimer|statement|act|treat))\p{L}).*"
    r"(?:\n[^\w\n]*(?:(?i:(?:all )?rights reserved)|\d+ (?:Franklin|Temple|Mass) .*)[^\w\n]*$)*"
)
#: A title above the text, such as "The MIT License (MIT)".
_TITLE = (
    r"(?i)\A\W*+(?:(?:the|mit|x11|expat|isc|bsd|0bsd|zlib|boost|software|new|modified|revised|simplified|free|zero|two|three|[023]|clause"
    r"|version|1\.0|august 17th|2003|unlicense|licen[cs]e)\b[^\w\n]*+)++(?:\n|\z)"
)
#: Marks of list items, which copies number in different ways.
_ITEM = r"(?m)^[^\w\n]*(?:\d{1,2}|[a-zA-Z])[.)]\s"


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in catalogue: ``licence``, ``text``. Texts with an appendix on their use are there without it too."""
    known = list(NOTICES)
    for file in sorted((files("storeledger.llm") / "licence_texts").iterdir(), key=lambda f: f.name):
        text, end = file.read_text(encoding="utf-8"), "END OF TERMS AND CONDITIONS"
        body = text.split(end)[0]
        known += [(file.name.removesuffix(".txt"), t) for t in dict.fromkeys([text, body, body + end if body != text else body])]
    return spark.createDataFrame(known, "licence string, text string")


def _words(text: Column) -> Column:
    """Lower-cased words with single spaces between them, without punctuation, in one spelling."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    spelled = words
    for old, new in SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{old}\b", new)
    for named, general in PARTIES.items():
        spelled = F.regexp_replace(spelled, named, general)
    # only texts with one of the spellings' first words or a party pay for the replacements
    stems = "|".join(sorted({old.split(" ")[0] for old in SPELLINGS}))
    return F.when(words.rlike(rf"\b({stems})|as is and|neither the name|in no event shall"), spelled).otherwise(words)


def _wording(text: Column) -> Column:
    """The words of a whole text but for its title, copyright lines and item marks, so that line breaks don't matter."""
    for left_out in (_COPYRIGHT, _TITLE, _ITEM):
        text = F.regexp_replace(text, left_out, "")
    return _words(text)


def licence_findings(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Licences that a document consists of, or names in a line of its own.

    ``docs`` has ``doc_id`` and ``text``, ``licences`` has ``licence`` and ``text``; other
    columns are ignored. Case, punctuation, spacing and some spellings don't matter, nor do a
    whole text's title, copyright lines, item marks and the parties that it names. Returns ``doc_id``, ``licence``, ``whole_text`` (the document is the licence text and
    nothing else) and ``n_lines`` (long; lines equal to a known text). NULL and empty texts, and
    licences without words, match nothing.
    """
    digest = lambda words: F.sha2(words, 256)
    known = licences.select("licence", digest(_wording(F.col("text"))).alias("digest")).distinct()
    known = known.where(F.col("digest") != digest(F.lit("")))
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(F.lit(False).alias("whole"), digest(_words(x)).alias("digest")))
    whole = F.struct(F.lit(True).alias("whole"), digest(_wording(F.col("text"))).alias("digest"))
    units = docs.where("text is not null").select("doc_id", F.explode(F.concat(F.array(whole), lines)).alias("u"))
    found = units.select("doc_id", "u.*").join(known, "digest")
    return found.groupBy("doc_id", "licence").agg(
        F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines")
    )
