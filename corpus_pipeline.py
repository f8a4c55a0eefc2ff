"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns, whatever their names. Every stage processes texts of any
length without truncation, sorts a null `doc_id` last, and returns empty output for empty input.

When run as a script, it checkpoints each stage's output and resumes after an interruption.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forecourt.llm import queries
from forecourt.llm.corpus import store
from forecourt.llm.line_dedup import drop_duplicate_lines
from forecourt.llm.mixing import apply_mix
from forecourt.llm.near_dedup import drop_near_duplicates
from forecourt.llm.packing import IslandPacker
from forecourt.llm.stages import run_stages
from forecourt.session import build_session
from forecourt.sources.storage import release_materialized, tidy


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table in `sf_dir`.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. Null labels
    are ignored. If no document has a label, all are kept.
    """
    model = queries.fit_quality(docs, queries.read(spark, sf_dir, "labels"))
    return model.keep_good(docs, queries.QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, drop documents left empty and recompute `n_chars`.

    The first occurrence by `doc_id` and line position is kept. Null and blank texts pass through
    unchanged. Rows with the same `doc_id` and text are deduplicated.
    """
    deduplicated = drop_duplicate_lines(docs)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their 5-word shingles, keeping the first.

    Texts that are null or have no words are never near-duplicates and are kept. Rows with the same
    `doc_id` and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the words.

    A null source is its own group, and null text has zero words. Rows with the same `doc_id` and
    text count as one document. A seeded hash breaks ties between documents of equal length.
    """
    return apply_mix(docs, queries.plan_source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into chunks with 16-bit token `ids`, `sequence_id` and `offset`.

    A document sampled twice is packed twice. Null or empty text yields only the end token.
    """
    return IslandPacker(queries.SEQUENCE_TOKENS).pack(
        queries.tokenize(docs, id_bytes=2)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet under `spark.checkpoint.dir` and read back, and is
    deleted once the next has been written. A stage's intermediate tables are deleted when it ends.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        result = tidy(stage, store)(spark, docs, sf_dir)
        if index:
            release_materialized(docs)
        docs = result
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the stages that have no saved output, and print each stage's row count and path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="gets a folder for each stage")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    for name, path in run_stages(spark, STAGES, options.data, options.output).items():
        print(f"{name:20} {spark.read.parquet(path).count():15,} rows  {path}")


if __name__ == "__main__":
    main()
