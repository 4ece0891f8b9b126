"""End-to-end tests for ingesting responses into the warehouse."""

from datetime import timedelta

import pytest

from macroloom.errors import ConstraintError, UnknownSourceError
from macroloom.jobs import enrich, ingest, setup, upsert
from macroloom.operators.freshness import FRESH, NO_DATA
from macroloom.operators.runs import get_latest_run_states
from macroloom.schemas import CATALOG_LINES, RESPONSES, RUN_LOG, SERIES
from macroloom.sources.providers import VALET
from tests.support.rows import (
    NOW,
    TODAY,
    day,
    feed,
    make_df,
    metadata,
    series,
    table,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def ready(warehouse):
    setup.register_sources(warehouse, NOW)
    return warehouse


def read_stored_values(warehouse):
    joined_df = warehouse.observations.join(warehouse.series, "series_id")
    return collect_sorted_tuples(
        joined_df, "source_series_id", "observation_date", "value"
    )


def read_logged_runs(warehouse):
    return get_latest_run_states(warehouse.read(RUN_LOG))


def test_daily_update_handles_successful_partial_and_failed_runs(spark, ready):
    today = str(TODAY)
    rows = [
        metadata(1, "FRED", "GOOD", "From a failed run", run_id=1),
        values(2, "FRED", "GOOD", [("2025-01-01", "1")], run_id=1),
        metadata(3, "FRED", "SPOILT", run_id=1),
        values(4, "FRED", "SPOILT", [(today, "n/a")], run_id=1),
        metadata(5, "FRED", "GOOD", "First", run_id=2),
        metadata(6, "FRED", "GOOD", "Second", run_id=2),
        values(7, "FRED", "GOOD", [(today, "2"), (today, "3")], run_id=2),
        values(8, "FRED", "UNDESCRIBED", [(today, "4"), (today, "n/a")], run_id=2),
        metadata(9, "FRED", "EMPTY", run_id=2),
        metadata(10, "VALET", "FXUSDCAD", run_id=3),
        values(11, "VALET", "FXUSDCAD", [(today, "1.25"), (today, "n/a")], run_id=3),
        metadata(12, "FRED", "UNTITLED", None, run_id=4),
        metadata(13, "VALET", "DOWN", run_id=5, http_status=503),
        metadata(14, "OTHER", "X", run_id=6),
    ]
    responses_df = table(spark, RESPONSES, rows * 2)

    def read_warehouse_state():
        tables = (ready.series, ready.read(RUN_LOG), ready.read(ingest.QUARANTINE))
        return [read_stored_values(ready), *map(collect_sorted_tuples, tables)]

    report = ingest.daily_update(ready, responses_df, NOW, TODAY)
    assert (report.ok, report.runs, report.failed_runs, report.stored_entries) == (
        False,
        6,
        4,
        3,
    )
    assert collect_sorted_tuples(report.details) == [(NO_DATA, 1, 0), (FRESH, 2, 2)]
    assert read_stored_values(ready) == [("FXUSDCAD", TODAY, 1.25), ("GOOD", TODAY, 3)]
    assert collect_sorted_tuples(ready.series, "source_series_id", "series_name") == [
        ("EMPTY", "Title"),
        ("FXUSDCAD", "Title"),
        ("GOOD", "First"),
    ]
    columns = ("run_key", "source_id", "status", "records_inserted", "records_skipped")
    assert collect_sorted_tuples(read_logged_runs(ready), *columns) == [
        ("1", 1, "failed", 0, 1),
        ("2", 1, "partial", 2, 0),
        ("3", 2, "success", 1, 1),
        ("4", 1, "failed", 0, 0),
        ("5", 2, "failed", 0, 0),
        ("6", None, "failed", 0, 0),
    ]

    state_before_rerun = read_warehouse_state()
    ingest.daily_update(ready, responses_df, NOW + timedelta(hours=1), TODAY)
    assert read_warehouse_state() == state_before_rerun


def test_daily_update_loads_only_runs_with_new_responses_and_preserves_corrections(
    spark, ready
):
    def run_daily_update():
        return ingest.daily_update(
            ready, table(spark, RESPONSES, landed_rows), NOW, TODAY
        )

    landed_rows = [
        metadata(1, "FRED", "A"),
        values(2, "FRED", "A", [(str(TODAY), "1")]),
    ]
    landed_rows += [metadata(3, "FRED", "B", run_id=2)]
    run_daily_update()
    (series_id,) = (
        ready.series.filter("source_series_id = 'A'").select("series_id").first()
    )
    upsert.merge_feed(ready, feed(spark, [(1, series_id, TODAY, 5, 0)]), NOW)

    landed_rows += [
        values(4, "FRED", "B", [(str(TODAY), "2")], run_id=2),
        landed_rows[1],
    ]
    pending_df = ingest.get_unloaded_responses(
        ready, table(spark, RESPONSES, landed_rows)
    )
    assert collect_sorted_tuples(pending_df, "response_id") == [(3,), (4,)]
    assert run_daily_update().runs == 1
    assert read_stored_values(ready) == [("A", TODAY, 5), ("B", TODAY, 2)]


def test_failed_load_is_logged_and_succeeds_on_retry(spark, ready, monkeypatch):
    rows = [metadata(1, "FRED", "A"), values(2, "FRED", "A", [("2025-01-01", "1")])]
    responses_df = table(spark, RESPONSES, rows)

    def raise_disk_full(*_, **__):
        assert collect_sorted_tuples(read_logged_runs(ready), "status") == [
            ("running",)
        ]
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ingest, "apply_changes", raise_disk_full)
        ingest.ingest(ready, responses_df, NOW)
    assert collect_sorted_tuples(
        read_logged_runs(ready), "status", "error_message"
    ) == [("failed", "OSError: disk full")]

    assert ingest.ingest(ready, responses_df, NOW).ok
    assert collect_sorted_tuples(
        read_logged_runs(ready), "status", "error_message"
    ) == [("success", None)]
    assert read_stored_values(ready) == [("A", day("2025-01-01"), 1)]


def test_ingest_filters_by_provider_codes_and_date_range(spark, ready):
    entries = [(f"2025-01-0{n}", str(n)) for n in (1, 2, 3)]
    rows = []
    for index, (source, code) in enumerate(
        [("VALET", "A"), ("VALET", "B"), ("FRED", "A")]
    ):
        rows += [
            metadata(2 * index, source, code),
            values(2 * index + 1, source, code, entries),
        ]
    target_date = day("2025-01-02")
    ingest.ingest_provider(
        ready,
        table(spark, RESPONSES, rows),
        NOW,
        VALET,
        ["A"],
        target_date,
        target_date,
    )
    assert read_stored_values(ready) == [("A", target_date, 2)]
    assert ready.series.count() == 1


def test_bulk_ingest_continues_after_failed_series(spark, ready):
    base_asset = {"asset_type": "time-series", "source": " fred", "status": "Planned"}
    codes = ["GOOD", "GOOD ", "BAD", "HALF", "ABSENT"]
    assets_df = table(
        spark, CATALOG_LINES, [{**base_asset, "asset_id": code} for code in codes]
    )
    rows = [
        metadata(i, "FRED", code)
        for i, code in enumerate(["GOOD", "BAD", "HALF", "UNLISTED"])
    ]
    rows += [
        values(5, "FRED", "GOOD", [("2025-01-01", "1"), ("2025-01-01", "2")], run_id=2),
        values(6, "FRED", "BAD", [("2025-01-01", "1"), ("2025-02-30", "1")]),
    ]
    report = ingest.bulk_ingest(ready, assets_df, table(spark, RESPONSES, rows), NOW)
    assert collect_sorted_tuples(
        report.details, "source_series_id", "outcome", "dates_stored"
    ) == [
        ("ABSENT", "not_fetched", 0),
        ("BAD", "failed", 0),
        ("GOOD", "success", 1),
        ("HALF", "partial", 0),
    ]
    assert read_stored_values(ready) == [("GOOD", day("2025-01-01"), 2)]
    assert collect_sorted_tuples(ready.series, "source_series_id") == [
        ("GOOD",),
        ("HALF",),
    ]


def test_manual_registration_preserves_existing_metadata(spark, ready):
    ddl = "source_series_id string, series_name string, series_type string"
    for rows in (
        [("A", "First", "FX")],
        [("A", "Second", None), ("B", "Other", "Macro")],
    ):
        ingest.register_series_manually(ready, "FRED", make_df(spark, ddl, rows), NOW)
    assert collect_sorted_tuples(ready.series, "series_name", "series_type") == [
        ("First", "FX"),
        ("Other", "Macro"),
    ]


def test_amend_series_updates_only_existing_series_of_given_source(spark, ready):
    series_df = make_df(
        spark, "source_series_id string, series_name string", [("A", "a"), ("B", "b")]
    )
    for source in ("FRED", "VALET"):
        ingest.register_series_manually(ready, source, series_df, NOW)
    ddl = "source_series_id string, series_type string, series_name string"
    enrich.amend_series(
        ready, "FRED", make_df(spark, ddl, [("A", "FX", None), ("Z", "FX", "z")])
    )
    assert collect_sorted_tuples(
        ready.series, "source_id", "series_name", "series_type"
    ) == [
        (1, "a", "FX"),
        (1, "b", None),
        (2, "a", None),
        (2, "b", None),
    ]
    with pytest.raises(ValueError, match="series_id"):
        enrich.amend_series(ready, "FRED", series_df.selectExpr("*", "1 AS series_id"))


def test_unregistered_provider_raises(spark, warehouse):
    with pytest.raises(UnknownSourceError, match="VALET"):
        ingest.register_only(warehouse, table(spark, RESPONSES, []), NOW, [VALET])


def test_load_new_runs_skips_finished_runs(spark, ready, tmp_path, monkeypatch):
    landing_path = str(tmp_path / "landing")
    today = str(TODAY)

    def append_responses(*rows):
        table(spark, RESPONSES, rows).write.parquet(landing_path, mode="append")

    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    append_responses(
        metadata(10, "FRED", "A", run_id=5),
        values(11, "FRED", "A", [(today, "1")], run_id=5),
    )
    append_responses(metadata(12, "FRED", "DOWN", run_id=6, http_status=503))
    assert ingest.load_new_runs(ready, landing_path, NOW).failed_runs == 1
    (series_id,) = ready.series.select("series_id").first()
    upsert.merge_feed(ready, feed(spark, [(1, series_id, TODAY, 5, 0)]), NOW)

    append_responses(
        values(13, "FRED", "A", [(today, "2")], run_id=5),
        metadata(14, "FRED", "DOWN", run_id=6),
    )
    append_responses(
        metadata(1, "FRED", "OLD", run_id=1),
        values(2, "FRED", "OLD", [(today, "3")], run_id=1),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ingest, "apply_changes", raise_disk_full)
        ingest.load_new_runs(ready, landing_path, NOW)
    assert [ingest.load_new_runs(ready, landing_path, NOW).runs for _ in range(2)] == [
        1,
        0,
    ]
    assert read_stored_values(ready) == [("A", TODAY, 5), ("OLD", TODAY, 3)]
    expected_statuses = [("1", "success"), ("5", "success"), ("6", "failed")]
    assert (
        collect_sorted_tuples(read_logged_runs(ready), "run_key", "status")
        == expected_statuses
    )


def test_series_types_derive_from_codes_or_overrides_and_persist_after_ingest(
    spark, ready
):
    def assign_types(*overrides, **options):
        ddl = "source_name string, source_series_id string, series_type string"
        typed_df = enrich.assign_series_types(
            ready, overrides=make_df(spark, ddl, overrides), **options
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                typed_df, "series_id", "series_type", "action"
            )
        ]

    typed_gdp = {"source_series_id": "GDP", "series_type": "Other"}
    valet_gdp = {"source_series_id": "GDP", "source_name": "VALET"}
    ready.replace(
        SERIES, series(spark, typed_gdp, valet_gdp, "DEXUSEU", "dexuseu", " CPI")
    )
    untyped = [(None, "untyped")] * 2
    assert assign_types() == [
        ("Other", "kept"),
        ("Macro", "assigned"),
        ("FX", "assigned"),
        *untyped,
    ]
    assert assign_types() == [
        ("Other", "kept"),
        ("Macro", "kept"),
        ("FX", "kept"),
        *untyped,
    ]
    updated = assign_types(("FRED", "GDP", "Output"), rules={"Lower": ["dex"]})
    assert (updated[0], updated[1][0]) == (("Output", "overridden"), "Macro")
    assert updated[3] == ("Lower", "assigned")
    with pytest.raises(ConstraintError, match="GDP"):
        assign_types(("FRED", "GDP", "One"), ("FRED", "GDP", "Another"))

    ingest.ingest(ready, table(spark, RESPONSES, [metadata(1, "FRED", "GDP")]), NOW)
    assert [row[0] for row in assign_types()] == [
        "Output",
        "Macro",
        "FX",
        "Lower",
        None,
    ]
