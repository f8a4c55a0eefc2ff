"""Run checkpointed corpus stages so that even an application crash loses at most one stage."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.storage import Folder, ManagedFolder, working_tables
from forecourt.sources.tables import table_path

# A stage takes the session, the previous stage's full output and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, str]:
    """Run the named `stages` on the `documents` table in `data_dir` and return their output paths.

    Each attempt writes Parquet to a new directory under `output_dir/<name>`, then adds a success
    marker identifying its input path. A stage is skipped if it already has a completed output for
    its input, so deleting an output reruns that stage and all downstream stages. Contents are not
    compared: use a new `output_dir` if the documents or stages change.
    """
    source = Folder(spark, table_path(data_dir, "documents"))
    output_paths = {}
    for name, stage in stages:
        stage_dir = Folder(spark, f"{output_dir}/{name}")
        marker = f"_made-from-{hashlib.sha256(source.qualified().encode()).hexdigest()}"
        attempts = (
            Folder(spark, f"{stage_dir.path}/{attempt}")
            for attempt in sorted(stage_dir.names())
        )
        checkpoint = next(
            (attempt for attempt in attempts if attempt.has_match(marker)), None
        )
        if checkpoint is None:
            with working_tables():
                output_df = stage(spark, spark.read.parquet(source.path), data_dir)
                checkpoint = _write_attempt(output_df, stage_dir.path)
            checkpoint.mark(marker)
        source, output_paths[name] = checkpoint, checkpoint.path
    return output_paths


def _write_attempt(df: DataFrame, stage_dir: str) -> Folder:
    attempt = ManagedFolder(df.sparkSession, stage_dir, "attempt")
    try:
        df.write.mode("append").parquet(attempt.path)
    except Exception:
        attempt.discard()
        raise
    return attempt
