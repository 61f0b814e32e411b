"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder holding the corpus tables
(``documents``, ``conversations``, ``embeddings``, ``labels``) as Parquet, and
returns one operator's result over a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellscope.llm import (byte_cnn, chat_tree, compression, divergence, mixing, packing, partenum, ring, subspace,
                           suffixes)
from cellscope.llm.tokens import default_vocabulary


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, Jaccard similarity of at least 0.85."""
    return partenum.similar_documents(read_table(spark, root, "documents"), width=4, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, with the document that keeps each."""
    return suffixes.repeated_passages(read_table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards whose row counts differ by one at most."""
    rows = read_table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text") + 1, F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return ring.assign_shards(rows, "doc_id", shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes from every document."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return divergence.judge_documents(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), default_vocabulary(), keep_ids=False).drop("ids")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their prefix-tree tokens."""
    nodes, members = chat_tree.format_conversations(turns, default_vocabulary())
    return chat_tree.read_conversations(nodes, members, default_vocabulary())


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality probability of every document, learnt from two thirds of the labels at most."""
    return byte_cnn.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity probability of every document, learnt from four fifths of the labels at most."""
    return compression.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return subspace.similar_vectors(read_table(spark, root, "embeddings"))
