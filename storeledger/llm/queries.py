"""Jobs over a folder of corpus tables, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.byte_bpe import decoded, encoded, read_ranks
from storeledger.llm.decontamination import leaked_passages
from storeledger.llm.exact_substrings import without_repeated_strings
from storeledger.llm.fuzzy_lines import without_repeated_lines
from storeledger.llm.host_trust import url_verdicts
from storeledger.llm.licences import known_licences, licence_findings
from storeledger.llm.line_labels import COUNTS, quality_verdicts
from storeledger.llm.main_text import main_texts
from storeledger.llm.personal_data import KINDS, personal_spans
from storeledger.llm.set_join import similarity_groups
from storeledger.llm.storage import broadcast_if_small, checkpointed
from storeledger.llm.vector_codes import coded_vectors, trained_codebooks, usable_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that the corpus repeats."""
    return without_repeated_strings(_table(spark, folder, "documents")).drop("kept").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts, and the verdict of the labelled lines, for every document."""
    verdicts = quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return verdicts.select("doc_id", *COUNTS, "base_failed", "kept", "content_share")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return decoded(encoded(_table(spark, folder, "documents"), ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with one line left of each group of similar lines."""
    return without_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similarity_groups(_table(spark, folder, "documents"), size=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents consist of or name."""
    return licence_findings(_table(spark, folder, "documents"), known_licences(spark))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_spans(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter(F.split("base", ","), lambda s: s.startswith(f"{kind}:"))).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")


def judged_urls(pages: DataFrame) -> DataFrame:
    """Verdicts on pages by this corpus's own rules and the links between hosts."""
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    rules = pages.sparkSession.createDataFrame(rules, "host string, path string, verdict string")
    return url_verdicts(pages, rules)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, its error beside that of its label, and a digest of the codebooks."""
    vectors = usable_vectors(_table(spark, folder, "embeddings"))
    books = trained_codebooks(vectors)
    coded = checkpointed(coded_vectors(vectors, books))
    errors = broadcast_if_small(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(errors, coded["label"].eqNullSafe(errors["label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(_table(spark, folder, "pages"))
