"""Change history of individual stations and sites across snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    trim,
    when,
)

from forecourt.functions.aggregates import product_list, total_capacity, total_nozzles
from forecourt.functions.cleaning import is_non_empty
from forecourt.functions.sphere import distance_km
from forecourt.functions.tax_id import company_prefix
from forecourt.layers.sightings import (
    OBSERVATION_KEY,
    filter_observation_rows,
    full_history_window,
    sightings,
    station_window,
    with_adjacent_dates,
    with_coordinates,
)
from forecourt.operators.keyed import null_safe_join
from forecourt.operators.ordered import with_previous
from forecourt.schemas import CITY_KEY, RAW_COORDINATE_COLUMNS, SNAPSHOT_DATE
from forecourt.sources.tables import read_table


def current_registry(silver: DataFrame) -> DataFrame:
    """Return each station's latest observation, first and last dates, and observation count."""
    attributes = ("razao_social", *CITY_KEY, "distribuidora")
    measures = {
        "capacity": total_capacity(),
        "nozzles": total_nozzles(),
        "products": product_list(),
    }
    summary = (
        sightings(silver, *attributes, **measures)
        .groupBy("cnpj")
        .agg(
            max_by(struct(*attributes, *measures), SNAPSHOT_DATE).alias("last"),
            F.min(SNAPSHOT_DATE).alias("first_seen"),
            F.max(SNAPSHOT_DATE).alias("last_seen"),
            count("*").alias("sightings"),
        )
    )
    return summary.select("cnpj", "last.*", "first_seen", "last_seen", "sightings")


def station_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station dimension with one row per version.

    `valid_to` is exclusive, and null for the latest version.
    """
    attributes = ("razao_social", *CITY_KEY, "distribuidora", "classe_posto")
    return _consecutive_runs(
        sightings(silver, *attributes), struct(*attributes)
    ).select(
        "cnpj",
        row_number().over(station_window()).alias("version_no"),
        *attributes,
        col(SNAPSHOT_DATE).alias("valid_from"),
        col("next_start").alias("valid_to"),
        "sightings",
    )


def interdiction_periods(silver: DataFrame) -> DataFrame:
    """Return each period a station was under an enforcement order, with the affected capacity."""
    is_interdicted = is_non_empty(trim("status_sigaf"))
    # Few stations are ever interdicted, so semi-join first to sort only their histories.
    affected_rows = null_safe_join(
        silver,
        silver.filter(is_interdicted).select("cnpj").distinct(),
        ["cnpj"],
        "semi",
    )
    observations = sightings(affected_rows, "status_sigaf", capacity=total_capacity())
    return (
        _consecutive_runs(observations, is_interdicted)
        .filter(is_interdicted)
        .selectExpr(
            "cnpj",
            f"{SNAPSHOT_DATE} AS start_date",
            "last_date",
            "next_start AS lifted_date",
            "sightings",
            "status_sigaf AS first_status",
            "capacity",
        )
    )


def _consecutive_runs(observations: DataFrame, tracked_value: Column) -> DataFrame:
    """Return the first observation of each consecutive run with the same non-null `tracked_value`.

    Adds the run's observation count (`sightings`), its `last_date` and the start of the following
    run (`next_start`). A run ends when the next one starts, or at the station's last observation.
    """
    flagged = observations.withColumns(
        {
            "starts": ~tracked_value.eqNullSafe(
                lag(tracked_value).over(station_window())
            ),
            "earlier": row_number().over(station_window()) - 1,
            "date_before": lag(SNAPSHOT_DATE).over(station_window()),
            "in_all": count("*").over(full_history_window()),
            "final_date": F.max(SNAPSHOT_DATE).over(full_history_window()),
        }
    )
    end_offset = coalesce(lead("earlier").over(station_window()), "in_all")
    return flagged.filter("starts").select(
        *observations.columns,
        (end_offset - col("earlier")).alias("sightings"),
        coalesce(lead("date_before").over(station_window()), "final_date").alias(
            "last_date"
        ),
        lead(SNAPSHOT_DATE).over(station_window()).alias("next_start"),
    )


def product_changes(silver: DataFrame) -> DataFrame:
    """Detect the fuels that a station 'added', 'removed' or 'changed' since its previous snapshot.

    Each row is compared with the station's previous snapshot to detect additions and changes, and
    with its next snapshot to detect removals.
    """
    products = (
        filter_observation_rows(silver)
        .filter("produto_nome IS NOT NULL")
        .selectExpr(
            *OBSERVATION_KEY,
            "produto_nome",
            "struct(tancagem_volume AS volume, quantidade_bicos AS nozzles) AS amounts",
        )
    )
    date = col(SNAPSHOT_DATE)
    prev_date = col("previous_date")
    next_date = col("next_date")
    amounts = col("amounts")
    prev_amounts = col("had")
    window = Window.partitionBy("cnpj", "produto_nome").orderBy(SNAPSHOT_DATE)
    compared = with_adjacent_dates(products).withColumns(
        {
            "had": when(lag(date).over(window) == prev_date, lag(amounts).over(window)),
            "goes_on": lead(date).over(window).eqNullSafe(next_date),
        }
    )

    def build_change(
        kind: str, from_date: Column, to_date: Column, old: Column, new: Column
    ) -> Column:
        fields = {
            "kind": lit(kind),
            "earlier": from_date,
            "later": to_date,
            "old": old,
            "new": new,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    added = when(
        prev_date.isNotNull() & prev_amounts.isNull(),
        build_change("added", prev_date, date, prev_amounts, amounts),
    )
    changed = when(
        amounts != prev_amounts,
        build_change("changed", prev_date, date, prev_amounts, amounts),
    )
    removed = when(
        ~col("goes_on"), build_change("removed", date, next_date, amounts, lit(None))
    )
    changes = compared.select(
        "cnpj", "produto_nome", inline(array(coalesce(added, changed), removed))
    )
    return changes.filter("kind IS NOT NULL").selectExpr(
        "cnpj",
        f"later AS {SNAPSHOT_DATE}",
        "produto_nome",
        "earlier AS previous_date",
        "kind AS change_kind",
        "old.volume AS old_volume",
        "new.volume AS new_volume",
        "old.nozzles AS old_nozzles",
        "new.nozzles AS new_nozzles",
    )


def ownership_changes(silver: DataFrame) -> DataFrame:
    """Return each site's operator changes, with the previous operator and the gap in days."""
    tenures = (
        filter_observation_rows(silver)
        .filter("codigo_simp <> '' AND cnpj <> ''")
        .groupBy("codigo_simp", "cnpj")
        .agg(
            F.min(SNAPSHOT_DATE).alias("first_seen"),
            F.max(SNAPSHOT_DATE).alias("last_seen"),
        )
    )
    # A plain window risks skew, since any number of operators may share a placeholder site code.
    successions = with_previous(tenures, ["codigo_simp"], ["first_seen", "cnpj"])
    return successions.filter("previous IS NOT NULL").select(
        "codigo_simp",
        "cnpj",
        col("previous.cnpj").alias("previous_cnpj"),
        "first_seen",
        col("previous.last_seen").alias("previous_last_seen"),
        datediff("first_seen", "previous.last_seen").alias("gap_days"),
        (company_prefix("cnpj") == company_prefix("previous.cnpj")).alias(
            "same_company"
        ),
    )


def station_relocations(silver: DataFrame, min_km: float = 0.5) -> DataFrame:
    """Return observations more than `min_km` from the station's previous valid coordinates."""
    geolocated = with_coordinates(
        sightings(silver, *RAW_COORDINATE_COLUMNS, *CITY_KEY)
    ).filter("located")
    prev_location = lag(struct(SNAPSHOT_DATE, "latitude", "longitude", *CITY_KEY)).over(
        station_window()
    )
    distance = distance_km(
        "before.latitude", "before.longitude", "latitude", "longitude"
    )
    displacements = geolocated.withColumn("before", prev_location).select(
        *OBSERVATION_KEY,
        col(f"before.{SNAPSHOT_DATE}").alias("previous_date"),
        "latitude",
        "longitude",
        distance.alias("distance_km"),
        expr("NOT (uf <=> before.uf AND municipio <=> before.municipio)").alias(
            "city_changed"
        ),
    )
    return displacements.filter(col("distance_km") > min_km)


def query_current_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return the latest record for each station."""
    return current_registry(read_table(spark, data_dir, "station_products"))


def query_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return each station's version history."""
    return station_history(read_table(spark, data_dir, "station_products"))


def query_interdiction_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return the enforcement periods."""
    return interdiction_periods(read_table(spark, data_dir, "station_products"))


def query_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return the changes in fuels, tank capacity and nozzles."""
    return product_changes(read_table(spark, data_dir, "station_products"))


def query_ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return each site's operator changes."""
    return ownership_changes(read_table(spark, data_dir, "station_products"))


def query_station_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return the relocations implied by reported coordinates."""
    return station_relocations(read_table(spark, data_dir, "station_products"))
