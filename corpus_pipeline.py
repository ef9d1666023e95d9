"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, tables folder) and returns a table that is written and read
again before the next one, so a lost executor costs at most the stage at hand.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import near_copies, packing, quality_rules, secret_scan
from ordersmith.llm.corpus_jobs import table, tokenizer_file
from ordersmith.llm.staging import stage


def with_text(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars as the text now is."""
    if "n_chars" in columns:
        documents = documents.withColumn("n_chars", F.length("text").cast("long"))
    return documents.select(*columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject poor documents and take lines that their host repeats out of the others."""
    judged = quality_rules.judge_documents(docs).where("kept")
    return with_text(judged.withColumn("text", F.col("clean_text")), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, alike by 80 percent or more.

    Rows that share an id share its fate; rows without an id stay.
    """
    groups = near_copies.near_copy_groups(docs, percent=80, bands=64)
    copies = groups.where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    return with_text(secret_scan.redact_secrets(docs, secret_scan.train_on(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their ids and places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken", None), end_id=0)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents in the tables folder."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
