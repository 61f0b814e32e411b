"""From raw documents to packed training sequences, in five stages.

Toxic documents go; of each group of near copies one stays; later copies of
repeated passages are cut; sources are mixed to their target weights; and the
result is packed into sequences. Each stage reads the table that the one
before it wrote in the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.llm import compression, mixing, packing, partenum, suffixes
from cellscope.llm.queries import read_table
from cellscope.llm.storage import Workspace
from cellscope.llm.tokens import default_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that compress like toxic text."""
    return compression.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 percent alike."""
    return partenum.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return suffixes.drop_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 1024 tokens."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back as the next one's input."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
