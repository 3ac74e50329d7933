"""Corpus jobs over a folder of tables, each a function of (spark, tables folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.llm import (backoff_scores, collocations, decontamination, domain_ratio, language, near_duplicates,
                             rule_ensemble, source_mix, token_counts, token_store, toxicity)
from incidentlab.session import work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_fold(folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus's token ids to a new store and read back where each document lies."""
    path = work_dir(spark, "token_ids", uuid.uuid4().hex)
    token_store.write_token_store(table(spark, tables_dir, "documents"), tokenizer_file(), path)
    return token_store.token_digests(spark, path)


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``trusted``: true for all that are labelled good, else null.

    The ids grow with the corpus, so they are shuffled at every size and never sent to every task.
    """
    ids = (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
           .withColumn("trusted", F.lit(True)))
    return documents.drop("trusted").join(ids.hint("shuffle_hash"), "doc_id", "left")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base text statistics and the verdict of the trusted-text ratio for every document."""
    docs = trusted_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return domain_ratio.score_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", id_fold(4) == 2)
    tree = language.fit_context_tree(language.training_texts(docs.where("NOT held_out")))
    found = language.identify_languages(docs, tree)
    return found.withColumn("held_out", id_fold(4) == 2).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes of every document."""
    return source_mix.mix_sources(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers or names."""
    return decontamination.benchmark_matches(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def learn_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of a corpus, learned from four of five folds of its labels."""
    return toxicity.fit_toxicity(*toxicity.labelled_texts(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels").where(id_fold(5) != 0)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity.score_toxicity(table(spark, tables_dir, "documents"), learn_toxicity(spark, tables_dir))
    return scored.select("doc_id", (id_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = rule_ensemble.score_quality(docs, rule_ensemble.fit_rules(docs, labels.where(id_fold(5) != 0)))
    return scored.select("doc_id", (id_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    vocabulary = token_counts.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.document_token_counts(table(spark, tables_dir, "documents"), vocabulary)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the words, pairs and triples of the whole corpus."""
    return backoff_scores.backoff_scores(table(spark, tables_dir, "documents"), order=3)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 closest phrases of two or three words in every language."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
