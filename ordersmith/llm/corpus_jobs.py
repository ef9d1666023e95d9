"""Named corpus jobs over a tables folder: each runs one operator and reports per document.

The folder holds ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).  Tokenizer files lie in the folder ``tokenizers``, by default
the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith import workspace
from ordersmith.llm import byte_pairs, nearest_vectors, near_copies, packing, page_text
from ordersmith.llm import quality_rules, repeated_text, secret_scan, sharding, token_files, url_filter
from ordersmith.llm.tokens import ids_crc32, read_file
from ordersmith.sources.catalog import table_path

BLOCKED = ["net/", "example.com/de/"]
ALLOWED = ["example.net/en/", "org/fr/"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str, folder: str | None) -> bytes:
    return read_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts per pattern, and where they are in its text."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(documents, secret_scan.train_on(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    known = F.filter("secrets", lambda x: x["kind"] != "model")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = table(spark, root, "embeddings")
    index = nearest_vectors.index_vectors(vectors)
    return nearest_vectors.nearest_vectors(index, vectors.where("vec_id % 50 = 0"), k=5)


def merged_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-pair ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    documents = table(spark, root, "documents").select("doc_id", "text")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(documents, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, BLOCKED, ALLOWED).drop("url")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    return page_text.extract_text(table(spark, root, "pages")).drop("html")


def token_file_contents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to token files; place, length and checksum of each as read back."""
    definition = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    folder = workspace.new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), folder, definition, end_id=1)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.arrow_udf(ids_crc32, "long")("ids").alias("ids_crc32")
    )


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of each document, and the one that stands for it."""
    return near_copies.near_copy_groups(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    return packing.pack_documents(table(spark, root, "documents"), ranks, end_id=0).drop("ids")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document, and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(table(spark, root, "documents").select("doc_id", "text", "source"))
    return judged.drop("text", "source", "clean_text")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of each document, in 24 shards of nearly equal size."""
    return sharding.shard_documents(table(spark, root, "documents"), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in passages of 200 bytes that occur elsewhere too."""
    found = repeated_text.remove_repeats(table(spark, root, "documents").select("doc_id", "text"), length=200)
    sizes = F.transform("removed", lambda x: x["end"] - x["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
