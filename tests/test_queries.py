"""Tests that compare the built-in queries with their DuckDB reference SQL."""

import importlib
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from macroloom import plans
from macroloom.plans.loading import queries as loading
from macroloom.plans.statements import statement
from tests.support.compare import assert_same_result, open_duckdb, run_sql


def find_queries_with_sql():
    for path in sorted(Path(plans.__file__).parent.glob("*/*.sql")):
        module = importlib.import_module(f"macroloom.plans.{path.parent.name}.queries")
        if hasattr(module, path.stem):
            yield pytest.param(getattr(module, path.stem), id=path.stem)


@pytest.mark.parametrize(
    ("query", "source"),
    [(loading.register_fred_series, "FRED"), (loading.register_valet_series, "VALET")],
)
def test_registered_series_match_reference_sql_except_new_ids(
    query, source, spark, data_dir, duck
):
    result = query(spark, data_dir)
    expected_sql = f"""SELECT * EXCLUDE (source_name) FROM ({statement("series_after_registration")})
                   WHERE source_name = '{source}'"""
    without_new_ids = result.withColumn(
        "series_id", expr("if(is_new, NULL, series_id)")
    )
    assert_same_result(without_new_ids, run_sql(duck, expected_sql))

    new_ids = [row.series_id for row in result.filter("is_new").collect()]
    existing_ids = run_sql(duck, "SELECT series_id FROM series_metadata")[
        "series_id"
    ].to_pylist()
    assert len({*new_ids, *existing_ids}) == len(new_ids) + len(existing_ids)


def test_run_log_matches_reference_sql_except_error_messages(spark, data_dir, duck):
    log = loading.ingest_run_log(spark, data_dir).toArrow()
    assert_same_result(
        log.drop_columns("error_message"), run_sql(duck, statement("run_outcomes"))
    )
    for run in log.to_pylist():
        assert (run["error_message"] is None) == (run["status"] == "success")


def test_views_match_reference_sql_before_and_after_load(spark, data_dir):
    def query_views(stage):
        return run_sql(
            conn, f"SELECT '{stage}' AS stage, * FROM ({statement('series_in_views')})"
        )

    with open_duckdb(data_dir) as conn:
        before = query_views("before")
        conn.execute(f"""
            CREATE TABLE registered AS SELECT * REPLACE (row_number() OVER () AS series_id)
                FROM ({statement("series_after_registration")});
            CREATE TABLE loaded AS SELECT series_id, observation_date, value
                FROM ({statement("observations_after_load")})
                JOIN registered USING (source_name, source_series_id);
            CREATE OR REPLACE VIEW series_metadata AS
                SELECT source_id, registered.* EXCLUDE (source_name)
                FROM registered JOIN data_sources USING (source_name);
            CREATE OR REPLACE VIEW economic_observations AS FROM loaded""")
        after = query_views("after")
    assert after.num_rows > before.num_rows
    assert_same_result(
        loading.ingest_to_views(spark, data_dir), pa.concat_tables([before, after])
    )
