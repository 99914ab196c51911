"""The corpus operators over a landing: each takes the session and the folder of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm import (collocations, credentials, decontaminate, licenses, main_text, mixing, ngram_join, packing, personal_data, quality,
                             spot_signatures, token_files)
from sparkledger.llm.links import stored

#: Weights that sources take in turn.
SOURCE_WEIGHTS = [3, 1, 2]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> F.Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    return decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    return token_files.token_digests(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mixture(_table(spark, folder, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "shard", "place")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return ngram_join.near_duplicate_groups(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    statistics = stored(quality.document_statistics(_table(spark, folder, "documents")))
    model = quality.fit_quality(statistics, _table(spark, folder, "labels").where(~held_out()))
    return (statistics.select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return spot_signatures.edit_fingerprints(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return main_text.extract_pages(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    return credentials.credential_report(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.find_licences(_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return collocations.collocations(_table(spark, folder, "documents"))
