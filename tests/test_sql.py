"""Tests that published SQL views and lookup functions match the corresponding operators."""

import random

import pytest

from macroloom import sql
from macroloom.errors import MissingTableError
from macroloom.functions.sphere import great_circle_sql
from macroloom.jobs import ingest, setup, upsert
from macroloom.operators import housing, runs
from macroloom.operators.geo import locations
from macroloom.plans.defaults import AS_OF
from macroloom.plans.statements import statement
from macroloom.schemas import (
    BOUNDARIES,
    OBSERVATIONS,
    RESPONSES,
    RUN_LOG,
    SEARCHES,
    SERIES,
)
from macroloom.sources.warehouse import Warehouse
from tests.support.compare import assert_same_result, run_sql
from tests.support.rows import (
    NOW,
    feed,
    make_df,
    metadata,
    series,
    table,
    collect_sorted_tuples,
    values,
)

VIEWS = (
    """fx_rates_normalized fx_volatility currency_strength_index macro_indicators_latest
    latest_observations recent_performance macro_monthly_summary interest_rate_weekly
    housing_affordability data_quality_dashboard series_summary regional_clusters fx_daily_summary
    admin_1_boundaries""".split()
)
CALLS = {
    **{name: f"SELECT * FROM {name}" for name in VIEWS},
    "yoy_growth_at": "SELECT * FROM yoy_growth",
    "latest_n_observations": """
        SELECT series_id, latest.* FROM (SELECT DISTINCT series_id FROM economic_observations),
        LATERAL get_latest_observations(series_id) AS latest""",
    "check_staleness": """
        SELECT found.* FROM series_metadata s,
        LATERAL check_data_staleness(s.series_id) AS found""",
    "series_within_radius": """
        SELECT request_id, found.* FROM sites,
        LATERAL find_series_near_location(lat, lon, radius_km) AS found""",
    "nearest_series": """
        SELECT request_id, rank, series_id, source_series_id, distance_km FROM sites,
        LATERAL find_nearest_series(lat, lon)""",
    "distance_between_sources": """
        SELECT a.source_name AS source_a, b.source_name AS source_b, distance_km
        FROM data_sources a JOIN data_sources b ON a.source_name < b.source_name,
        LATERAL distance_between_sources(a.source_name, b.source_name)
        WHERE distance_km IS NOT NULL""",
    "series_by_geography": "SELECT * FROM series_by_geography()",
    "series_type_centroid": """
        SELECT found.* FROM (SELECT DISTINCT series_type AS kind FROM series_metadata),
        LATERAL series_type_centroid(kind) AS found""",
}


@pytest.fixture(scope="module", autouse=True)
def published(snapshot):
    for _ in range(2):
        sql.publish(snapshot, AS_OF)
    snapshot.read(SEARCHES).createOrReplaceTempView("sites")


def test_views_without_reference_sql_match_operators(spark, snapshot):
    ratios_df = housing.compute_affordability(
        snapshot.observations, snapshot.sourced_series
    )
    expected_by_view = {
        "cook_county_housing_pilot": housing.pilot_county(ratios_df),
        "series_map_data": locations.build_map_markers(
            snapshot.observations, snapshot.series
        ),
        "ingestion_log": runs.get_latest_run_states(snapshot.read(RUN_LOG)),
    }
    for view_name, expected_df in expected_by_view.items():
        assert_same_result(spark.table(view_name), expected_df.toArrow())


def test_lookups_accept_constant_arguments(spark, duck):
    series_id, window_end, _, expected_average = (
        run_sql(
            duck,
            f"FROM ({statement('moving_average')}) ORDER BY value_count DESC LIMIT 1",
        )
        .to_pylist()[0]
        .values()
    )
    average_df = spark.sql(
        "SELECT calculate_moving_average(?, ?)", args=[series_id, window_end]
    )
    assert average_df.first()[0] == pytest.approx(expected_average)
    assert (
        spark.sql("SELECT calculate_moving_average(-1, DATE '2025-01-01')").first()[0]
        is None
    )
    assert spark.sql("FROM find_nearest_series(40.7128, -74.0060, 3)").count() == 3
    assert (
        spark.sql("FROM distance_between_sources('FRED', 'FRED')").first().distance_km
        == 0
    )


@pytest.mark.parametrize(
    "call",
    [
        "* FROM calculate_yoy_growth(2, DATE '2024-01-01')",
        "* FROM get_latest_observations(2, 3)",
        "* FROM check_data_staleness(2)",
        "calculate_moving_average(2, DATE '2024-01-01')",
    ],
)
def test_single_series_lookup_pushes_down_filter(call, spark, capsys):
    spark.sql(f"SELECT {call}").explain("formatted")
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    bounds = ("GreaterThanOrEqual(series_id,2)", "LessThanOrEqual(series_id,2)")
    assert scans
    for scan in scans:
        assert "EqualTo(series_id,2)" in scan or all(bound in scan for bound in bounds)


@pytest.mark.parametrize(
    "query",
    [
        "* FROM wanted, LATERAL calculate_yoy_growth(id, day)",
        "* FROM wanted, LATERAL get_latest_observations(id, 3)",
        "* FROM wanted, LATERAL check_data_staleness(id)",
        "calculate_moving_average(id, day) FROM wanted",
        "* FROM sites, LATERAL find_series_near_location(lat, lon, radius_km)",
        "* FROM sites, LATERAL find_nearest_series(lat, lon, int(request_id % 5))",
        "* FROM find_nearest_series(40.7, -74.0, 2000)",
    ],
)
def test_per_row_lookup_uses_equi_join(query, spark, capsys):
    keys_sql = (
        "SELECT series_id AS id, observation_date AS day FROM latest_observations"
    )
    spark.sql(f"WITH wanted AS ({keys_sql}) SELECT {query}").explain()
    plan = capsys.readouterr().out
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_nearest_lookup_supports_per_site_limit(spark, duck):
    nearest_df = spark.sql(
        """SELECT request_id, rank, series_id, source_series_id, distance_km FROM sites,
           LATERAL find_nearest_series(lat, lon, int(request_id % 5))"""
    )
    expected_sql = f"FROM ({statement('nearest_series')}) WHERE rank <= request_id % 5"
    assert_same_result(nearest_df, run_sql(duck, expected_sql))


@pytest.fixture
def analyst(spark):
    """Return a separate session that shares no temporary views with the writer session."""
    return spark.newSession()


def test_nearest_lookup_is_exact_for_dense_clusters_ties_poles_and_any_limit(
    analyst, tmp_path
):
    rng = random.Random(3)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(150)]
    points += [(rng.gauss(10, 0.002), rng.gauss(50, 0.002)) for _ in range(150)]
    points += [(-75.5, 45.25)] * 100 + [(1.0, 0.0), (-1.0, 0.0), (0.0, 1.0)] * 5
    points += [
        (180.0, 10.0),
        (-180.0, 10.0),
        (179.999, 10.0),
        (190.0, 10.0),
        (33.0, 90.0),
    ]
    ids = rng.sample(range(-(2**18), 2**18), len(points))
    series_rows = [{"series_id": i, "location": point} for i, point in zip(ids, points)]
    warehouse = Warehouse(analyst, str(tmp_path))
    warehouse.replace(SERIES, series(analyst, *series_rows, {"series_id": 2**19}))
    sql.publish(warehouse, AS_OF)

    origins = [
        *points[::20],
        (0.0, 0.0),
        (-179.9999, 10.0),
        (0.0, 90.0),
        (0.0, -90.0),
        (None, 1.0),
    ]
    sites = [
        (*origin, k) for origin in origins for k in (None, -1, 0, 1, 7, 120, 2**31 - 1)
    ]
    make_df(analyst, "x double, y double, k int", set(sites)).createOrReplaceTempView(
        "sites"
    )
    lookup_sql = "SELECT x, y, k, rank, series_id FROM sites, LATERAL find_nearest_series(y, x, k)"
    distance_sql = great_circle_sql("x", "y", "lon", "lat")
    brute_force_sql = f"""
        SELECT x, y, k, row_number() OVER (PARTITION BY x, y, k ORDER BY {distance_sql}, series_id) AS rank,
               series_id FROM sites, series_locations WHERE x IS NOT NULL"""
    assert_same_result(
        analyst.sql(lookup_sql),
        analyst.sql(brute_force_sql).filter("rank <= k").toArrow(),
    )


def test_views_reflect_writes_from_another_session(
    spark, analyst, warehouse, monkeypatch
):
    def collect_rates():
        return collect_sorted_tuples(
            analyst.sql("SELECT usd_per_fx FROM fx_rates_normalized")
        )

    setup.initialize(warehouse, NOW)
    sql.publish(Warehouse(analyst, warehouse.root, read_only=True), AS_OF)
    monkeypatch.delattr(sql, "publish")
    assert collect_rates() == []

    rows = [
        metadata(1, "VALET", "FXUSDCAD"),
        values(2, "VALET", "FXUSDCAD", [("2025-6-30", 1.25)]),
    ]
    ingest.ingest(warehouse, table(spark, RESPONSES, rows), NOW)
    assert collect_rates() == [(0.8,)]

    (series_id,) = warehouse.series.select("series_id").first()
    changes_df = feed(
        spark, [(1, series_id, "2025-06-30", 2, 0), (2, series_id, "1999-01-04", 4, 0)]
    )
    upsert.merge_feed(Warehouse(spark, warehouse.root), changes_df, NOW)
    assert collect_rates() == [(0.25,), (0.5,)]
    assert collect_sorted_tuples(
        analyst.sql(f"SELECT value FROM get_latest_observations({series_id}, 1)")
    ) == [(2,)]

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Warehouse, "_publish")
        warehouse.replace(OBSERVATIONS, warehouse.observations.filter("value = 4"))
    with pytest.raises(Exception, match="is being replaced"):
        collect_rates()
    assert warehouse.holds(OBSERVATIONS) and collect_rates() == [(0.25,)]


def test_view_reflects_initial_load_of_prepared_table(
    analyst, warehouse, snapshot, duck
):
    query = "SELECT * FROM admin_1_boundaries"
    sql.prepare(warehouse)
    sql.publish(Warehouse(analyst, warehouse.root, read_only=True), AS_OF)
    assert analyst.sql(query).isEmpty() and analyst.catalog.tableExists(
        "fx_daily_summary"
    )

    warehouse.replace(BOUNDARIES, snapshot.read(BOUNDARIES))
    # Calling prepare() again must preserve existing rows.
    sql.prepare(warehouse)
    assert_same_result(
        analyst.sql(query), run_sql(duck, statement("admin_1_boundaries"))
    )


def test_read_only_publish_raises_when_tables_are_missing(analyst, tmp_path):
    with pytest.raises(MissingTableError):
        sql.publish(Warehouse(analyst, str(tmp_path), read_only=True), AS_OF)


def test_nearest_lookup_bounds_shuffled_rows_per_site_on_dense_grid(analyst, tmp_path):
    analyst.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    points = [{"location": (x / 16, 40 + y / 16)} for x in range(48) for y in range(48)]
    warehouse = Warehouse(analyst, str(tmp_path))
    warehouse.replace(SERIES, series(analyst, *points))
    sql.publish(warehouse, AS_OF)
    nearest_df = analyst.sql(
        """SELECT * FROM (SELECT 41 + id / 100 AS y, 2 - id / 100 AS x FROM range(100)),
           LATERAL find_nearest_series(y, x, 10)"""
    )
    assert len(nearest_df.collect()) == 100 * 10
    stages = (
        nearest_df._jdf.queryExecution()
        .executedPlan()
        .context()
        .stageCache()
        .valuesIterator()
    )
    stage_row_counts = []
    while stages.hasNext():
        stage_row_counts.append(
            int(str(stages.next().getRuntimeStatistics().rowCount().get()))
        )
    assert max(stage_row_counts) < 100 * 250
