"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and encode its documents.

``run(spark, folder)`` takes the landing's ``documents`` through ``STAGES``.
Each stage works on all that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm import decontaminate, mixing, ngram_join, quality, token_files
from sparkledger.llm.links import new_folder, stored
from sparkledger.llm.queries import SOURCE_WEIGHTS


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents whose id is not among those found; their columns may have any names."""
    out = found.select(F.col("doc_id").alias("doc_id"))
    return docs.join(out, docs["doc_id"] == out["doc_id"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, takes for good."""
    statistics = stored(quality.document_statistics(docs))
    model = quality.fit_quality(statistics, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, statistics.where(model.score() < 0.5))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    copies = ngram_join.near_duplicate_groups(docs).where("component_id <> doc_id")
    return _without(docs, copies)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    found = decontaminate.benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture takes them, in its order."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token shards of the corpus, and where each document stands in them."""
    return token_files.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landing's documents; each stage's rows are stored before the next one reads them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
