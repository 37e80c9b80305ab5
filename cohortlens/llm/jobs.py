"""Jobs over the corpus tables: each is a function of (spark, data_dir).

The tables are <data_dir>/<name>.parquet: documents (doc_id, text, lang,
source, n_chars), labels (doc_id, quality, toxic) and embeddings (vec_id,
embedding). Vocabulary files are read from the folder ``tokenizers``, by default
the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import binary_codes, byte_bpe, hyper_minhash, jaccard, language, mixing, quality_classifier, quality_rules, repeated_passages, token_counts, toxicity
from cohortlens.llm.labels import held_out, training_labels


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str, tokenizers: str | None = None) -> str:
    """Path of a vocabulary file in the folder ``tokenizers``, or in TOKENIZER_DIR."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of the ids and of the decoded bytes."""
    docs = corpus_table(spark, data_dir, "documents")
    return byte_bpe.round_trip_digests(docs, vocabulary("byte_bpe_50k.tiktoken", tokenizers))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and which documents exceed 512."""
    docs = corpus_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json", tokenizers))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    plan = mixing.plan_mix(corpus_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_verdicts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Repetition and vocabulary-fit measures of every document, and whether the rules keep it."""
    return quality_rules.judge(corpus_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model", tokenizers))


def _with_split(scores: DataFrame, parts: int, part: int) -> DataFrame:
    return scores.select("doc_id", held_out(parts, part).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *[c for c in scores.columns if c not in ("doc_id", "score")])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled two thirds that are not held out."""
    labels = training_labels(corpus_table(spark, data_dir, "labels"), "quality", 3, 1)
    scores = quality_classifier.score_quality(corpus_table(spark, data_dir, "documents"), labels)
    return _with_split(scores, 3, 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the three quarters that are not held out."""
    docs = corpus_table(spark, data_dir, "documents")
    found = language.identify(docs, language.learn(docs, ~held_out(4, 2)))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled four fifths that are not held out."""
    labels = training_labels(corpus_table(spark, data_dir, "labels"), "toxic", 5, 0)
    return _with_split(toxicity.score_toxicity(corpus_table(spark, data_dir, "documents"), labels), 5, 0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, by exact shingle overlap."""
    return jaccard.link_documents(corpus_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, found by sketches, and whether it is the one to keep."""
    linked = hyper_minhash.link_documents(corpus_table(spark, data_dir, "documents"), shingle_words=4, percent=80)
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings nearest by sign code to every hundredth one (ids divisible by 100)."""
    vectors = corpus_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    codes = binary_codes.sign_codes(vectors)
    found = binary_codes.nearest_codes(codes.where(F.col("id") % 100 == 0), codes, 10)
    return found.select(F.col("query_id").alias("vec_id"), "rank", F.col("id").alias("neighbour_id"), "distance")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parts of documents, of 50 words or more, that other documents have too."""
    return repeated_passages.find_repeats(corpus_table(spark, data_dir, "documents"))
