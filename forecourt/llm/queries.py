"""Queries that run the operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from forecourt.llm.block_max import BlockMaxSearch
from forecourt.llm.language_model import LanguageModel
from forecourt.llm.license_scan import scan_licenses
from forecourt.llm.line_dedup import dedup_lines
from forecourt.llm.mixing import cycle_weights, measure_documents, plan_mix
from forecourt.llm.near_dedup import find_near_duplicates, word_resemblance
from forecourt.llm.packing import IslandPacker
from forecourt.llm.projection_forest import ProjectionForest
from forecourt.llm.quality import QualityModel
from forecourt.llm.suffix_dedup import remove_repeats
from forecourt.llm.tokenizing import tokenize_into_chunks
from forecourt.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `num_folds` is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model to predict `labels.quality` from text and character count, holding out 20%."""
    train_labels = labels.filter(~in_fold(0, 5)).select(
        "doc_id", col("quality").alias("label")
    )
    return QualityModel.fit(docs, train_labels, metadata=[zeroifnull(length("text"))])


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus size by `SOURCE_WEIGHTS`, using each document at most twice."""
    sizes = measure_documents(docs)
    return plan_mix(
        sizes, cycle_weights(sizes, SOURCE_WEIGHTS), share=1.5, max_copies=2
    )


def tokenize(
    docs: DataFrame, id_bytes: int, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of at most `SEQUENCE_TOKENS` token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_chunks(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID, id_bytes)


def query_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return per-document statistics."""
    return remove_repeats(read(spark, data_dir, "documents"), length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def query_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return dedup_lines(read(spark, data_dir, "documents"))


def query_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the location of its highest-coverage match."""
    best_pos = array_position("matches.coverage", array_max("matches.coverage")).cast(
        "int"
    )
    scans = scan_licenses(read(spark, data_dir, "documents"))
    return scans.withColumn("best", get("matches", best_pos - 1)).select(
        "doc_id",
        size("matches").alias("n_matches"),
        array_join("licenses", ", ").alias("licenses"),
        "best.*",
    )


def query_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th vector."""
    vectors = read(spark, data_dir, "embeddings")
    forest = ProjectionForest(k=20)
    return forest.search(forest.index(vectors), vectors.filter("vec_id % 20 = 0"))


def query_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% similarity of their 4-word shingles."""
    clusters = find_near_duplicates(
        read(spark, data_dir, "documents"), word_resemblance(words=4)
    )
    return clusters.withColumn("kept", expr("doc_id <=> component_id"))


def query_exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches by quantised inner product for every 100th vector."""
    vectors = read(spark, data_dir, "embeddings")
    search = BlockMaxSearch(k=10, scale=1024)
    return search.search(search.index(vectors), vectors.filter("vec_id % 100 = 0"))


def query_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    return plan_source_mix(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def query_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 6/7 of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def query_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed sequences and a checksum of its token ids."""
    chunks = tokenize(read(spark, data_dir, "documents"), id_bytes=4)
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return IslandPacker(SEQUENCE_TOKENS).pack(checksummed)


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read(spark, data_dir, "documents")
    scored = fit_quality(docs, read(spark, data_dir, "labels")).score(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(0, 5).alias("held_out"), "score", predicted)
