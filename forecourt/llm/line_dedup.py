"""Remove exact and near-duplicate lines across a corpus, such as menus and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    expr,
    get,
    least,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
)

from forecourt.llm.corpus import (
    IDENTITY_COLUMNS,
    digest,
    join_results,
    store,
    with_identity,
)
from forecourt.llm.linking import near_duplicate_groups, with_group
from forecourt.llm.minhash import SimilarityConfig, characters
from forecourt.llm.texts import WHITE_SPACE
from forecourt.operators.keyed import first_per_key
from forecourt.sources.storage import release_materialized


def character_resemblance(width: int = 6, percent: int = 80) -> SimilarityConfig:
    """Build a config requiring `percent` Jaccard similarity on shingles of `width` characters."""
    return SimilarityConfig(
        characters, width, percent, band_rows=5, miss_rate=1e-4, sketch_samples=128
    )


def dedup_lines(
    docs: DataFrame,
    config: SimilarityConfig = character_resemblance(),
    tile_seats: int = 768,
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed` and the deduplicated `text` for each document.

    Text is split on line feeds. Lines are trimmed and ASCII-lowercased for comparison only. In each
    connected component of similar lines, the first by `doc_id` and line position is kept; this also
    applies within a document. Blank lines are always kept. A null text has no lines and stays null.
    Rows with the same `doc_id` and text count as one document.
    """
    annotated = _with_kept_lines(docs, config, tile_seats)
    return annotated.select(
        col("row.doc_id").cast("bigint").alias("doc_id"),
        when(col("row.text") != "", col("n_lines")).otherwise(0).alias("n_lines"),
        expr("n_lines - size(kept)").alias("n_removed"),
        _remaining_text().alias("text"),
    )


def drop_duplicate_lines(
    docs: DataFrame,
    config: SimilarityConfig = character_resemblance(),
    tile_seats: int = 768,
) -> DataFrame:
    """Deduplicate the lines of `text` as `dedup_lines` does, preserving all other columns.

    A document is dropped if it had lines removed and no non-blank lines remain.
    """
    annotated = _with_kept_lines(docs, config, tile_seats)
    retained_docs = annotated.filter("has_content OR size(kept) = n_lines")
    updated_row = col("row").withField("text", _remaining_text())
    return retained_docs.select(updated_row.alias("row")).select("row.*")


def _with_kept_lines(
    docs: DataFrame, config: SimilarityConfig, tile_seats: int
) -> DataFrame:
    """Return each document's `row`, `n_lines`, retained line indices (`kept`) and `has_content`."""
    exploded = with_identity(docs).select(
        *IDENTITY_COLUMNS, posexplode_outer(split("text", "\n")).alias("place", "line")
    )
    lines = exploded.select(
        *IDENTITY_COLUMNS, "place", _trim_line(col("line")).alias("text")
    )
    line_digests = store(
        lines.withColumn("digest", when(col("text") != "", digest())).drop("text")
    )
    groups = near_duplicate_groups(lines, line_digests.count(), config, tile_seats)

    members = with_group(line_digests.filter("digest IS NOT NULL"), groups)
    first_occurrences = first_per_key(
        members.drop("digest"), ["component"], *IDENTITY_COLUMNS, "place"
    )
    blank_lines = line_digests.filter("digest IS NULL").drop("digest")
    line_counts = line_digests.groupBy(*IDENTITY_COLUMNS).agg(
        (F.max("place").cast("bigint") + 1).alias("n_lines")
    )
    combined = first_occurrences.drop("component").withColumn("content", lit(True))
    for df in (blank_lines, line_counts):
        combined = combined.unionByName(df, allowMissingColumns=True)
    # A document's lines are spread across partitions, so map-side aggregation would not help.
    by_document = combined.repartition(*IDENTITY_COLUMNS).groupBy(*IDENTITY_COLUMNS)
    doc_results = store(
        by_document.agg(
            F.max("n_lines").alias("n_lines"),
            sort_array(collect_set("place")).alias("kept"),
            (count("content") > 0).alias("has_content"),
        )
    )
    release_materialized(line_digests, groups)
    return join_results(docs, doc_results, "inner")


def _trim_line(line: Column) -> Column:
    """Trim whitespace, checking the end bytes first because trimming decodes the whole line."""
    end_bytes = (substring(line.cast("binary"), position, 1) for position in (1, -1))
    return when(least(*end_bytes) > lit(b" "), line).otherwise(
        btrim(line, lit(WHITE_SPACE))
    )


def _remaining_text() -> Column:
    """Rebuild the text from its retained lines, splitting only if some but not all were removed."""

    def join_kept_lines(lines: Column) -> Column:
        return array_join(
            transform("kept", lambda position: get(lines, position)), "\n"
        )

    return (
        when(size("kept") == col("n_lines"), col("row.text"))
        .when(size("kept") == 0, "")
        .otherwise(transform(array(split("row.text", "\n")), join_kept_lines)[0])
    )
