"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, folder) and works on all that the one before kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.byte_bpe import decoded, encoded, read_ranks
from storeledger.llm.decontamination import leaked_passages
from storeledger.llm.fuzzy_lines import without_repeated_lines
from storeledger.llm.line_labels import quality_verdicts
from storeledger.llm.set_join import similarity_groups
from storeledger.session import warehouse_root


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    verdicts = quality_verdicts(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one line of each group of similar lines."""
    return without_repeated_lines(docs).select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    firsts = similarity_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    leaks = leaked_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and decode them again: ``doc_id``, ``ids`` and ``decoded_sha256``, the digest of the decoded bytes."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return decoded(encoded(docs, ranks), ranks).select("doc_id", "ids", F.sha2("bytes", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unique_lines),
    ("near-copy join", unique_documents),
    ("decontamination", clean_documents),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of ``folder``; each result is stored in the warehouse and read again."""
    area = f"{warehouse_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{area}/{number}")
        docs = spark.read.parquet(f"{area}/{number}")
    return docs
