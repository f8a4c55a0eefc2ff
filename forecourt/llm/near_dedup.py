"""Near-duplicate document detection using MinHash LSH, odd sketches and exact verification."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from forecourt.llm.corpus import (
    IDENTITY_COLUMNS,
    digest,
    frugal,
    join_results,
    store,
    with_identity,
)
from forecourt.llm.linking import near_duplicate_groups, with_group
from forecourt.llm.minhash import SimilarityConfig
from forecourt.llm.texts import text_blocks, word_hashes
from forecourt.sources.storage import release_materialized


def word_resemblance(words: int = 5, percent: int = 80) -> SimilarityConfig:
    """Return a config with shingles of `words` words and a Jaccard threshold of `percent`."""
    return SimilarityConfig(
        word_hashes, words, percent, band_rows=5, miss_rate=1e-7, sketch_samples=512
    )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = word_resemblance(),
    tile_seats: int = 768,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row.

    `component_id` is the smallest `doc_id` in the row's connected component of near duplicates.
    Words are split on ASCII whitespace and compared with A-Z lowercased. Text that is null or has
    no words matches nothing. Duplicate rows each get the same result.
    """
    grouped = _assign_duplicate_groups(docs, config, tile_seats)
    return grouped.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = word_resemblance(),
    tile_seats: int = 768,
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group, with all its columns.

    Documents with no words are all kept. Duplicate rows are reduced to one.
    """
    canonical = _assign_duplicate_groups(docs, config, tile_seats).filter(
        "id = first.id AND tag = first.tag"
    )
    return join_results(
        docs, canonical.select(*IDENTITY_COLUMNS).distinct(), "left_semi"
    ).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig, tile_seats: int
) -> DataFrame:
    """Return each row's identity, `n_shingles` and its group's canonical row as struct `first`."""

    @frugal
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches):
            sizes = pa.array(config.sets(block).counts)
            yield batch.drop_columns("text").append_column("n_shingles", sizes)

    texts = with_identity(docs).select(
        *IDENTITY_COLUMNS, "doc_id", digest().alias("digest"), "text"
    )
    schema = "id bigint, tag bigint, doc_id bigint, digest binary, n_shingles bigint"
    shingle_counts = store(texts.mapInArrow(count_shingles, schema))
    groups = near_duplicate_groups(texts, shingle_counts.count(), config, tile_seats)

    doc_key = struct(*IDENTITY_COLUMNS, "doc_id")
    members = store(with_group(shingle_counts.filter("n_shingles > 0"), groups))
    canonical = store(members.groupBy("component").agg(F.min(doc_key).alias("first")))
    release_materialized(groups)
    empty_docs = shingle_counts.filter("n_shingles = 0").withColumn("first", doc_key)
    return (
        members.join(canonical, "component").drop("component").unionByName(empty_docs)
    )
