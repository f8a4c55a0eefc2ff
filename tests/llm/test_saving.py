"""Reloaded models and indexes give the same results after their scratch tables are released."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from forecourt.llm.language_model import LanguageModel, Training
from forecourt.llm.projection_forest import ForestIndex, ProjectionForest
from forecourt.llm.quality import QualityModel
from forecourt.sources.storage import release_materialized
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def docs(spark):
    rng = random.Random(19)
    return documents(
        spark,
        [(n, generate_text(rng, n), "ab"[n % 2]) for n in range(40)] + [(40, None)],
    )


def test_language_model_save_and_load(spark, docs, tmp_path):
    model = LanguageModel.fit(
        docs, Training(width=4, rows=64, steps=1, max_frequent=100)
    )
    expected = model.score(docs).toArrow()
    model.save(f"{tmp_path}/model")
    release_materialized(model.counts)
    assert_rows_equal(
        LanguageModel.load(spark, f"{tmp_path}/model").score(docs), expected
    )


def test_quality_model_save_and_load(spark, docs, tmp_path):
    labels = make_df(
        spark, {"doc_id": "bigint", "label": "int"}, [(n, n % 2) for n in range(30)]
    )
    model = QualityModel.fit(docs, labels, metadata=["source"])
    path = f"{tmp_path}/model"
    model.save(spark, path)
    assert_rows_equal(
        QualityModel.load(spark, path, ["source"]).score(docs), model.score(docs)
    )
    with pytest.raises(ValueError, match="1 metadata"):
        QualityModel.load(spark, path)
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)


def test_forest_index_save_and_load(spark, tmp_path):
    points = np.random.default_rng(20).normal(size=(400, 6)).tolist()
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(400), "embedding": points})
    )
    forest = ProjectionForest(k=3, trees=4, leaf_size=16, shard_rows=150)
    index = forest.index(vectors_df)
    expected = forest.search(index, vectors_df).toArrow()
    index.save(f"{tmp_path}/index")
    release_materialized(index.forests.table)
    assert_rows_equal(
        forest.search(ForestIndex.load(spark, f"{tmp_path}/index"), vectors_df),
        expected,
    )
