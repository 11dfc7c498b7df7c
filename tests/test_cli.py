"""End-to-end tests for the command-line interface."""

import re

import pytest

from flagfall.catalog import QUERIES
from flagfall.cli import COMMANDS, main
from tests.builders import (
    collect_rows,
    trip,
    count_trips_per_day,
    write_parquet_file,
    write_fleet_file,
    write_zone_file,
)


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.folder.path])


@pytest.mark.parametrize(
    "command", [handler.__name__.replace("_", "-") for handler in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: flagfall {command}" in capsys.readouterr().out


def test_list_queries_prints_every_query_with_description(capsys):
    main(["list-queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_batch_pipeline_from_staging_to_published_report(
    run, warehouse, tmp_path, capsys
):
    days = [f"2024-01-0{day}" for day in range(1, 6)]
    write_fleet_file(tmp_path / "in", "yellow", "2024-01", map(trip, days))
    run("stage", "--input", tmp_path / "in")
    run("load-zones", "--input", write_zone_file(tmp_path / "zones.csv"))

    source_args = ("--source", warehouse.raw.folder.path)
    run("load-next-day", *source_args)
    run("catch-up", *source_args, "--max-days", 2)
    run("daily-cycle", *source_args, "--run-at", "2024-02-01T06:00")
    run("status", *source_args)
    assert re.search(
        r"2024-01-04\|2024-01-05\| +1\| +1\| +1\| +OK", capsys.readouterr().out
    )

    for step in ("staging", "raw", "fact", "cycles"):
        run("ledger", step)
        assert "2024-01-0" in capsys.readouterr().out

    run(
        "restate",
        "--source",
        write_parquet_file(tmp_path / "fix.parquet", [trip(days[0])] * 3),
    )
    assert count_trips_per_day(warehouse.fact.read())[days[0]] == 3
    run("repair", *source_args, "--by-content")
    run("compact")
    assert count_trips_per_day(warehouse.fact.read()) == dict.fromkeys(days, 1)

    run("check", *source_args, "--rule", "cheap=total_amount <= 10")
    failures = warehouse.quality_log.read().filter("status = 'FAIL'")
    assert collect_rows(failures, "check_name") == [("cheap",)]
    run("metrics", *source_args, "--anchor", days[0], "--window-days", 2)
    assert sorted(collect_rows(warehouse.metrics.read(), "trips_count")) == [(1,), (3,)]
    run("quarantine")
    assert warehouse.sound.read().count() == 5
    run("publish", "--only", "earnings_by_hour", "--method", "approx")
    assert collect_rows(warehouse.report("earnings_by_hour").read()) == [(0, 60.0, 5)]


def test_built_warehouse_supports_sql_and_revenue_merges(
    spark, run, warehouse, tmp_path, capsys
):
    write_fleet_file(tmp_path / "in", "green", "2024-01", [trip(), trip()])
    write_zone_file(tmp_path / "in" / "zone_lookup.csv")
    run("build", "--input", tmp_path / "in")
    join_clause = "fact_trips JOIN dim_location ON location_id = pickup_location_id"
    run("sql", f"SELECT zone, count(*) AS trips FROM {join_clause} GROUP BY zone")
    assert re.search(r"Mill *\|2", capsys.readouterr().out)

    run("rebuild-revenue")
    source_args = (
        "--source",
        write_parquet_file(tmp_path / "delivery.parquet", [trip()]),
    )
    for kind in ("restated", "late", "late"):
        run("merge-revenue", *source_args, "--kind", kind, "--delivery", kind)
    report_df = spark.read.parquet(f"{warehouse.folder.path}/live/revenue_by_delivery")
    assert collect_rows(report_df, "taxi_type", "trips_count") == [("yellow", 2)]


def test_streaming_pipeline_from_fleet_files_to_live_report(
    spark, run, warehouse, tmp_path
):
    for fleet in ("yellow", "green"):
        write_fleet_file(tmp_path / "in" / fleet, fleet, "2024-01", [trip()])
    run("load-zones", "--input", write_zone_file(tmp_path / "zones.csv"))
    run("stream-files", "--input", tmp_path / "in")
    run("stream-fact", "--input", warehouse.raw.folder.path)
    run("stream-report", "revenue_daily", "--input", warehouse.raw.folder.path)
    assert count_trips_per_day(warehouse.fact.read()) == {"2024-01-10": 2}
    report_df = spark.read.parquet(f"{warehouse.folder.path}/live/revenue_daily")
    assert (
        collect_rows(report_df, "pickup_zone", "total_revenue") == [("Mill", 10.0)] * 2
    )


def test_sample_copied_over_jdbc_loads_into_fact_table(run, warehouse, tmp_path):
    options_path = tmp_path / "jdbc.properties"
    options_path.write_text("# Made up for the test.\n\ncreate = true\n")
    table_url = f"jdbc:derby:memory:{tmp_path.name}#trips"
    source = write_parquet_file(tmp_path / "trips.parquet", [trip()] * 5)
    copy_args = [
        "copy-sample",
        "--source",
        source,
        "--target",
        table_url,
        "--rows",
        "3",
    ]
    main([*copy_args, "--target-options", str(options_path)])
    run("load-day", "--source", table_url, "--day", "2024-01-10")
    assert count_trips_per_day(warehouse.fact.read()) == {"2024-01-10": 3}


def test_query_prints_result_or_writes_parquet(spark, small_dir, tmp_path, capsys):
    main(["query", "fleet_migration", "--input", small_dir])
    assert "likely_migrated_to_green" in capsys.readouterr().out
    main(
        [
            "query",
            "fleet_migration",
            "--input",
            small_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_status_shows_stored_cursor_when_source_has_only_newer_dates(
    run, tmp_path, capsys
):
    run(
        "backfill",
        "--source",
        write_parquet_file(tmp_path / "old.parquet", [trip("2024-01-10")]),
    )
    source = write_parquet_file(
        tmp_path / "new.parquet", [trip("2024-01-20"), trip("2024-01-21")]
    )
    run("status", "--source", source)
    assert re.search(
        r"2024-01-10\|2024-01-20\| +2\| +2\| +11\| +FAIL", capsys.readouterr().out
    )


def test_migration_cohorts_are_configurable(run, warehouse, tmp_path, capsys):
    trips = [trip("2024-02-01", taxi_type="green"), trip("2024-03-01")]
    cohort_args = ("--migration", "green:2024-02,yellow:2024-03")
    run(
        "backfill",
        "--source",
        write_parquet_file(tmp_path / "trips_raw.parquet", trips),
    )
    run("load-zones", "--input", write_zone_file(tmp_path / "zones.csv"))
    run("publish", "--only", "fleet_migration", *cohort_args)
    assert collect_rows(warehouse.report("fleet_migration").read()) == [(1, 1, 0, 1)]
    main(["query", "fleet_migration", "--input", str(tmp_path), *cohort_args])
    assert re.search(r"\|1 +\|1 +\|0 +\|1 ", capsys.readouterr().out)


def test_stages_monthly_files_in_database(spark, tmp_path):
    write_fleet_file(tmp_path, "green", "2024-01", [trip()] * 3)
    jdbc_url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    main(["stage-database", "--input", str(tmp_path), "--database", jdbc_url])
    assert spark.read.jdbc(jdbc_url, "green_tripdata").count() == 3
