"""Test model accuracy against baselines, reproducibility and edge-case handling."""

import math
from datetime import date
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from forecourt import schemas
from forecourt.models.anomalies import anomaly_scores
from forecourt.models.capacity import capacity_estimate
from forecourt.models.entity_resolution import resolve_stations
from forecourt.models.holdout import is_held_out
from forecourt.models.segments import segment_stations
from forecourt.models.station_class import predict_station_class
from forecourt.models.switch_risk import estimate_brand_switch_risk
from forecourt.sources.tables import read_table
from tests.brute_force import group_rows
from tests.support import (
    FEB,
    JAN,
    MAR,
    assert_rows_equal,
    collect_dicts,
    make_df,
    make_silver_df,
    run_reference_sql,
    collect_tuples,
)

CUTOFF = date(2025, 6, 30)


@pytest.fixture(scope="module")
def silver(spark, large_sample):
    return read_table(spark, str(large_sample), "station_products")


@pytest.fixture(scope="module")
def odd_silver(spark, odd):
    return read_table(spark, str(odd), "station_products")


@pytest.fixture(scope="module")
def odd_stations(odd) -> list[dict]:
    return run_reference_sql(odd, "latest_sightings").to_pylist()


def perturb_holdout_rows(silver_df, column: str, value: object):
    """Set `column` to `value` for holdout stations and repartition to change the row order."""
    perturbed_col = when(is_held_out(), value).otherwise(col(column))
    return silver_df.withColumn(column, perturbed_col).repartition(5)


def test_capacity_estimates_beat_median_baseline(silver):
    rows = collect_dicts(capacity_estimate(silver).where("tancagem_volume > 0"))
    train_median = median(row["tancagem_volume"] for row in rows if not row["held_out"])
    holdout_rows = [row for row in rows if row["held_out"]]
    model_error = median(
        abs(row["estimate"] - row["tancagem_volume"]) for row in holdout_rows
    )
    baseline_error = median(
        abs(train_median - row["tancagem_volume"]) for row in holdout_rows
    )
    assert model_error <= 0.7 * baseline_error


def test_capacity_estimates_ignore_holdout_volumes(odd_silver):
    estimates_df = capacity_estimate(odd_silver).drop("tancagem_volume")
    perturbed_df = capacity_estimate(
        perturb_holdout_rows(odd_silver, "tancagem_volume", 777.0)
    )
    assert collect_tuples(estimates_df) == collect_tuples(
        perturbed_df.drop("tancagem_volume")
    )
    assert all(0 < row["estimate"] < math.inf for row in collect_dicts(estimates_df))


def test_class_predictions_beat_chance_on_macro_recall(silver):
    rows = collect_dicts(
        predict_station_class(silver).where("held_out AND classe_posto IS NOT NULL")
    )
    recalls = [
        fmean(row["predicted_class"] == row["classe_posto"] for row in class_rows)
        for class_rows in group_rows(rows, "classe_posto").values()
        if len(class_rows) >= 20
    ]
    assert len(recalls) >= 2
    assert fmean(recalls) >= 1 / len(recalls) + 0.15


def test_class_predictions_ignore_holdout_labels(odd_silver, odd_stations):
    predictions_df = predict_station_class(odd_silver)
    perturbed_df = predict_station_class(
        perturb_holdout_rows(odd_silver, "classe_posto", "OTHER")
    )
    assert collect_tuples(predictions_df.drop("classe_posto")) == collect_tuples(
        perturbed_df.drop("classe_posto")
    )
    assert_rows_equal(
        predictions_df.where("predicted_class IS NOT NULL").select(
            "cnpj", "classe_posto"
        ),
        [(station["cnpj"], station["classe_posto"]) for station in odd_stations],
    )


def test_predicted_class_is_null_only_without_training_labels(spark):
    # Tax ID 'b' is in the holdout set and shares no feature values with training station 'a'.
    holdout_station = {
        "cnpj": "b",
        "quantidade_bicos": 4,
        "tancagem_volume": 9.0,
        "unidade_medida_tancagem": "M3",
    }
    rows = [holdout_station | {"produto_nome": fuel} for fuel in ("ETANOL", "DIESEL")]
    untrained_df = predict_station_class(make_silver_df(spark, rows))
    assert_rows_equal(untrained_df, [("b", None, True, None)])
    trained_df = predict_station_class(
        make_silver_df(spark, [*rows, {"cnpj": "a", "classe_posto": "X"}])
    )
    assert_rows_equal(trained_df, [("a", "X", False, "X"), ("b", None, True, "X")])


def test_switch_risk_meets_auc_threshold(silver):
    rows_by_outcome = group_rows(
        collect_dicts(estimate_brand_switch_risk(silver, CUTOFF)), "switched"
    )
    positive_scores, negative_scores = (
        np.array([row["risk"] for row in rows_by_outcome[(label,)]])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.62


def test_switch_risk_ignores_snapshots_after_cutoff(odd, odd_silver):
    scores_df = estimate_brand_switch_risk(odd_silver, CUTOFF)
    history_df = odd_silver.where(col("data_obtencao_anp") <= CUTOFF).repartition(5)
    assert collect_tuples(scores_df.drop("switched")) == collect_tuples(
        estimate_brand_switch_risk(history_df, CUTOFF).drop("switched")
    )

    expected = []
    for (cnpj,), snapshots in group_rows(
        run_reference_sql(odd, "sightings").to_pylist(), "cnpj"
    ).items():
        brand_by_date = {row["seen_on"]: row["distribuidora"] for row in snapshots}
        if brand := brand_by_date.get(
            max((day for day in brand_by_date if day <= CUTOFF), default=None)
        ):
            later_brands = {
                other for day, other in brand_by_date.items() if day > CUTOFF and other
            }
            expected.append((cnpj, brand, bool(later_brands - {brand})))
    assert_rows_equal(scores_df.where("risk BETWEEN 0 AND 1").drop("risk"), expected)


def test_segments_are_compact(silver):
    segments_pdf = segment_stations(silver).toPandas()
    features = segments_pdf[["products", "nozzles", "diesel_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments_pdf["segment"]).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf["segment"]].sum()
        <= 0.4 * scaled.size
    )
    assert (squared_distances.argmin(axis=1) == segments_pdf["segment"]).mean() >= 0.95


def test_segments_are_independent_of_row_order(odd_silver, odd_stations):
    segments_df = segment_stations(odd_silver)
    assert collect_tuples(segments_df) == collect_tuples(
        segment_stations(odd_silver.repartition(5))
    )
    expected = [
        (
            row["cnpj"],
            len(row["fuels"]),
            row["nozzles"] or 0,
            fmean("DIESEL" in (fuel or "") for fuel in row["fuels"]),
        )
        for row in odd_stations
    ]
    assert_rows_equal(
        segments_df.where("segment BETWEEN 0 AND 5").drop("segment"), expected
    )


def test_injected_anomalies_rank_highest(spark):
    def make_snapshot(station_id: int, day: date) -> dict:
        return {
            "cnpj": str(station_id),
            "data_obtencao_anp": day,
            "uf": "AL",
            "municipio": "MACEIÓ",
            "distribuidora": "BETA" if (station_id, day) == (1, FEB) else "ALFA",
            "tancagem_volume": (
                30_000.0 if station_id == 2 else 10.0 + station_id % 3 * 5
            ),
            "unidade_medida_tancagem": "M³",
            "quantidade_bicos": 2,
            "latitude_anp4c_original": f"-{20 if (station_id, day) == (3, FEB) else 9}:3{station_id % 4}:0",
            "longitude_anp4c_original": "-35:40:00",
        }

    silver_df = make_silver_df(
        spark, (make_snapshot(n, day) for n in range(200) for day in (JAN, FEB, MAR))
    )
    top_anomalies_df = (
        anomaly_scores(silver_df)
        .where("review_rank <= 3")
        .select("cnpj", "main_reason")
    )
    assert_rows_equal(
        top_anomalies_df,
        [("1", "brand_changes"), ("2", "smallest_tank_m3"), ("3", "longest_move_km")],
    )


def test_edge_case_stations_get_finite_anomaly_scores_and_correct_ranks(
    odd_silver, odd_stations
):
    rows = collect_dicts(anomaly_scores(odd_silver))
    assert sorted(row["cnpj"] for row in rows) == sorted(
        row["cnpj"] for row in odd_stations
    )
    for row in rows:
        assert 0 <= row["score"] < math.inf
        assert row["review_rank"] == 1 + sum(
            other["score"] > row["score"] for other in rows
        )


@pytest.fixture
def ids_path(tmp_path) -> str:
    return str(tmp_path / "ids")


def test_station_id_is_stable_across_spellings_owners_and_snapshots(spark, ids_path):
    # All names, addresses and tax IDs are synthetic.
    original = {
        "cnpj": "11222333000181",
        "codigo_simp": "1",
        "razao_social": "POSTO SÃO JOÃO LTDA",
        "endereco": "RUA DO SOL, 10",
        "municipio": "MACEIÓ",
        "latitude_anp4c_original": "-09:30:00",
        "longitude_anp4c_original": "-35:40:00",
    }
    missing_location = {"codigo_simp": None, "latitude_anp4c_original": None}
    same_station = [
        {"cnpj": "11.222.333/0001-81", "razao_social": None, "endereco": None},
        {
            "cnpj": None,
            "razao_social": "POSTO SAO JOAO",
            "endereco": "RUA DO SOL 10",
            **missing_location,
        },
        {"cnpj": "sold", "razao_social": "REDE NOVA", "codigo_simp": "2"},
    ]
    other_stations = [
        {"cnpj": "branch", "codigo_simp": "3", "endereco": "RUA DA LUA, 5"},
        {"cnpj": "neighbour", "razao_social": "OUTRO", "endereco": "RUA DO SOL, 12"},
    ]
    later_rows = [
        original | overrides | {"data_obtencao_anp": FEB}
        for overrides in same_station + other_stations
    ]
    empty_records_df = make_df(spark, schemas.STATION_RECORDS_SCHEMA, [])

    (initial_row,) = collect_dicts(
        resolve_stations(empty_records_df, make_silver_df(spark, [original]), ids_path)
    )
    rows = collect_dicts(
        resolve_stations(
            empty_records_df, make_silver_df(spark, [original, *later_rows]), ids_path
        )
    )
    id_by_cnpj = {row["cnpj"]: row["station_id"] for row in rows}
    assert {id_by_cnpj[row["cnpj"]] for row in [original, *same_station]} == {
        initial_row["station_id"]
    }
    assert len(set(id_by_cnpj.values())) == 3


def test_resolves_stations_without_site_codes(spark, large_sample, silver, ids_path):
    records_df = read_table(spark, str(large_sample), "station_records").withColumn(
        "codigosimp", lit("")
    )
    resolved_df = resolve_stations(
        records_df, silver.withColumn("codigo_simp", lit("")), ids_path
    )
    join_keys = ["cnpj", "razao_social", "endereco"]
    sites_df = silver.where("codigo_simp <> '' AND cnpj <> ''").select(
        *join_keys, "codigo_simp"
    )
    id_pairs = collect_dicts(
        sites_df.join(resolved_df.drop("codigo_simp"), join_keys)
        .select("codigo_simp", "station_id")
        .distinct()
    )
    for id_column in ("codigo_simp", "station_id"):
        one_to_one_rate = fmean(
            len(rows) == 1 for rows in group_rows(id_pairs, id_column).values()
        )
        assert one_to_one_rate >= 0.95


def test_resolves_all_edge_case_tax_ids(spark, odd, odd_silver, ids_path):
    records_df = read_table(spark, str(odd), "station_records")
    resolved_df = resolve_stations(records_df, odd_silver, ids_path).where(
        "station_id IS NOT NULL"
    )
    assert_rows_equal(
        resolved_df.select("cnpj").distinct(),
        odd_silver.select("cnpj").union(records_df.select("cnpj")).distinct(),
    )


def station_ids(spark, ids_path: str, *rows: dict) -> dict[tuple, str]:
    empty_records_df = make_df(spark, schemas.STATION_RECORDS_SCHEMA, [])
    resolved_rows = collect_dicts(
        resolve_stations(empty_records_df, make_silver_df(spark, rows), ids_path)
    )
    return {
        (row["razao_social"], row["municipio"]): row["station_id"]
        for row in resolved_rows
    }


def test_late_arriving_snapshot_preserves_station_id(spark, ids_path):
    existing_row = {
        "cnpj": "11222333000181",
        "razao_social": "POSTO SOL",
        "data_obtencao_anp": MAR,
    }
    late_row = existing_row | {"razao_social": "POSTO DO SOL", "data_obtencao_anp": JAN}
    (assigned_id,) = station_ids(spark, ids_path, existing_row).values()
    assert list(station_ids(spark, ids_path, existing_row, late_row).values()) == [
        assigned_id,
        assigned_id,
    ]
    assert list(station_ids(spark, ids_path, late_row).values()) == [assigned_id]


def test_placeholder_tax_id_and_generic_address_do_not_merge_stations(spark, ids_path):
    generic_fields = {"cnpj": "00000000000000", "endereco": "RODOVIA BR 101, S/N"}
    stations = [("A", "MACEIÓ"), ("B", "OSÓRIO"), ("C", "OSÓRIO")]
    rows = (
        generic_fields | {"razao_social": name, "municipio": city}
        for name, city in stations
    )
    assert len(set(station_ids(spark, ids_path, *rows).values())) == 3
