"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes
every stage's result to the shared work folder and reads it back for the next,
so a lost executor repeats part of one stage at most. The first stage numbers the
rows, and the others tell them apart by these numbers: ids may be missing or
repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, jaccard, mixing, quality_rules, repeated_passages
from cohortlens.llm.jobs import corpus_table, vocabulary
from cohortlens.llm.selection import ROW_KEY, drop_documents, with_row_keys
from cohortlens.session import scratch_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    docs = with_row_keys(docs)
    verdicts = quality_rules.judge(docs.withColumn("doc_id", F.col(ROW_KEY)), vocabulary("piece_bpe_32k.model"))
    return drop_documents(docs, verdicts.where("not kept"), ROW_KEY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: four fifths or more of their runs of five words in common."""
    return jaccard.keep_first(with_row_keys(docs), shingle_words=5, percent=80, key=ROW_KEY)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every passage of 50 words or more in one document only."""
    cut = repeated_passages.remove_copies(with_row_keys(docs), ROW_KEY)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its weight."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("shared passages", cut_shared_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the token ids."""
    folder = scratch_dir(spark, "corpus")
    docs = corpus_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
