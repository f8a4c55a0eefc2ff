"""A pipeline resumes after its last completed stage and never reuses another input's results."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from forecourt.llm.stages import run_stages
from forecourt.sources.storage import Folder, materialize
from tests.support import SimulatedCrash, assert_rows_equal, stopping

EXPECTED_ROWS = [(1,), (3,), (5,)]


class RecordingPipeline:
    """A two-stage pipeline over ids 0 to 2 that records its stage calls and scratch files."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark = spark
        self.data = str(base_dir / "data")
        self.output = base_dir / "output"
        self.calls, self.working_files = [], []
        self.stages = [self.stage("double", "2 * id"), self.stage("add", "id + 1")]
        spark.range(3).write.parquet(f"{self.data}/documents.parquet")

    def stage(self, name: str, expression: str) -> tuple:
        def apply(spark, docs, data_dir):
            self.calls.append(name)
            scratch_df = materialize(docs)
            self.working_files += [
                Path(uri.removeprefix("file:")) for uri in scratch_df.inputFiles()
            ]
            return scratch_df.selectExpr(f"{expression} AS id")

        return name, apply

    def run(self):
        paths = run_stages(self.spark, self.stages, self.data, str(self.output))
        return self.spark.read.parquet(paths["add"])


@pytest.fixture
def chain(spark, tmp_path) -> RecordingPipeline:
    return RecordingPipeline(spark, tmp_path)


def test_reruns_only_failed_stage_and_cleans_up_scratch_tables(chain):
    original_stage = chain.stages[1]
    chain.stages[1] = chain.stage(
        "add", "if(id = 4, raise_error('fails on purpose'), id)"
    )
    with pytest.raises(SparkRuntimeException, match="fails on purpose"):
        chain.run()
    chain.stages[1] = original_stage
    for _ in range(2):
        assert_rows_equal(chain.run(), EXPECTED_ROWS)
    assert chain.calls == ["double", "add", "add"]
    assert chain.working_files and not any(map(Path.exists, chain.working_files))


def test_output_without_completion_marker_is_recomputed(chain):
    with stopping(Folder, "mark"), pytest.raises(SimulatedCrash):
        chain.run()
    assert_rows_equal(chain.run(), EXPECTED_ROWS)
    assert chain.calls == ["double", "double", "add"]


def test_different_input_reruns_all_stages(spark, chain, tmp_path):
    chain.run()
    chain.data = str(tmp_path / "empty")
    spark.range(0).write.parquet(f"{chain.data}/documents.parquet")
    assert_rows_equal(chain.run(), [])
    assert chain.calls == ["double", "add"] * 2


def test_cli_reports_each_stage(chain, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", chain.stages)
    corpus_pipeline.main(["--data", chain.data, "--output", str(chain.output)])
    report = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [["double", "3"], ["add", "3"]]
    assert_rows_equal(chain.spark.read.parquet(report[-1][-1]), EXPECTED_ROWS)
