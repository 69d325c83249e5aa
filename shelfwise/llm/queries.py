"""The training-text operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole Parquet tables and returns
one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination,
    hard_negatives,
    html_text,
    language_id,
    line_dedup,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    source_mixing,
    token_counts,
    url_filter,
    whitening,
)
from shelfwise.sources.tables import read_table

URL_RULES = (
    url_filter.UrlRule(url_filter.ALLOW, "com"),
    url_filter.UrlRule(url_filter.BLOCK, "example.com", "/en/"),
    url_filter.UrlRule(url_filter.ALLOW, "www.example.com", "/en/"),
    url_filter.UrlRule(url_filter.BLOCK, "net", "/es/"),
    url_filter.UrlRule(url_filter.BLOCK, "net", "/fr/"),
)


def _fold(folds: int) -> Column:
    """A document's fold, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels of two folds of three."""
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = quality_classifier.score_quality(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.drop("text_hash")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Word pieces of each document; the vocabulary defaults to a file in the folder ``TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three folds of four."""
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents")
    filters = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rules above or by what they teach."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text after lines that repeat earlier ones are deleted, and how many characters went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.length("text").alias("before"))
    removed = (F.col("before") - F.length("text")).alias("removed_chars")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "text", removed)


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the voting rules keep it."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents")).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix of all sources by rotating weights takes."""
    mix = source_mixing.mix_sources(read_table(spark, data_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of each page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def hard_negatives_of_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh label is moved on by one, so labels are imperfect."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too, as a digest."""
    shorter = repeated_passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return shorter.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sixteen whitened components of each embedding, in steps of 1/64, with measures of the fit."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    distinct = whitening.distinct_vectors(vectors)
    fit = whitening.fit_whitening(distinct, components=16)
    # NULL where the exact number does not fit 64 bits.
    apart = F.zip_with("vector", F.array(*map(F.lit, fit.sums)), lambda x, total: F.coalesce(x, F.lit(0)) * fit.n - total)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda all_, x: F.try_add(all_, F.try_multiply(x, x)))
    explained = F.array(*(F.lit(float(share)) for share in fit.variances / (fit.total_variance or 1)))
    return (
        whitening.whiten(vectors, fit)
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(fit.n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.element_at(explained, F.col("place") + 1).alias("explained"),
            F.lit(whitening.identity_error(distinct, fit)).alias("identity_error"),
        )
    )
