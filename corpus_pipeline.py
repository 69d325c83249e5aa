"""From raw documents to a training mix.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps with the columns of the ``documents`` table. Every
result is written as Parquet and read again for the next stage, so a lost executor
costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import drop_contaminated
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.near_duplicates import drop_near_duplicates
from shelfwise.llm.quality_rules import drop_low_quality
from shelfwise.llm.source_mixing import take_mix
from shelfwise.sources.tables import read_table
from shelfwise.storage import join, new_output_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_low_quality(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete lines that repeat earlier ones; documents of which nothing is left go."""
    shorter = drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take sources by weight; a document that is taken several times has as many rows."""
    return take_mix(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; stage results stay in the shared folder."""
    out = new_output_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = join(out, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
