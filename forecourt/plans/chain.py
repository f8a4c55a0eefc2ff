"""Restartable end-to-end pipeline from the API to the gold layer."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.gold_loads import PROFILE, silver_to_gold
from forecourt.plans.ingest import ingest_to_bronze, require_records
from forecourt.plans.silver_loads import read_records, replace_silver
from forecourt.sources.lake import Lake
from forecourt.sources.service import PageSource, RecordedService
from forecourt.sources.storage import Folder, scratch_path


def api_to_gold(
    source: PageSource,
    lake_root: str,
    run_name: str = "initial",
    protect_other_states: bool = False,
) -> list[str]:
    """Ingest into bronze, rebuild silver from all daily bronze snapshots, then rebuild gold.

    Each stage reads the previous stage's output, and a failure stops the pipeline. Completed
    stages are recorded under `run_name`: reuse the name to resume, or pass a new one, such as the
    date, to rerun. Returns the names of the stages run by this call.
    """
    spark, lake = source.spark, Lake(lake_root)
    stages = {
        "bronze": lambda: require_records(
            ingest_to_bronze(source, lake.bronze, protect_other_states)
        ),
        "silver": lambda: replace_silver(read_records(spark, lake.bronze), lake.silver),
        "gold": lambda: silver_to_gold(spark, lake.silver, lake.gold),
    }
    progress = Folder(spark, f"{lake_root}/_runs/{run_name}")
    pending_stages = [name for name in stages if name not in progress.names()]
    for name in pending_stages:
        stages[name]()
        progress.mark(name)
    return pending_stages


def query_api_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on recorded API responses in a scratch lake and return station profiles."""
    lake = Lake(scratch_path(spark, "lake"))
    api_to_gold(RecordedService.from_folder(spark, data_dir), lake.root)
    return PROFILE.stored(spark, lake.gold).read()
