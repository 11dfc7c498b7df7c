"""Tests for file sources, directory-backed tables, JDBC tables and staging.

The JDBC tests use the embedded Derby database that ships with Spark. It runs in-process
and does not open a port.
"""

import math
import uuid
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from flagfall.functions.expressions import with_columns
from flagfall.operators.ordering import take_sample
from flagfall.plans.ingestion import load_zone_file
from flagfall.plans.loading import backfill_fact_trips
from flagfall.schemas import FACT_TRIPS_SCHEMA, RAW_TRIPS_SCHEMA
from flagfall.sources import queries, scans, sinks
from flagfall.sources.dataset import read_raw
from flagfall.sources.locations import Location
from flagfall.sources.staging import append_staging, append_staging_to_database
from flagfall.sources.tables import open_table
from tests.builders import (
    make_arrow_table,
    make_fact_df,
    make_raw_df,
    collect_rows,
    trip,
    count_trips_per_day,
    write_parquet_file,
)
from tests.comparison import assert_same_rows
from tests.faults import stopped_at
from tests.plans import get_formatted_plan

ZONE_HEADER = '"Id","District","Name","Area"\n'


@pytest.fixture
def database():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


class TestZones:
    def test_preserves_quoted_text_and_overwrites_on_reload(self, warehouse, tmp_path):
        csv_path = tmp_path / "zones.csv"
        rows = '1,"Île"," Pier ""4"", East\\",""\n2,"N/A","two\nlines",\n'
        csv_path.write_text(ZONE_HEADER + rows, encoding="utf-8")
        load_zone_file(csv_path, warehouse)
        load_zone_file(csv_path, warehouse)
        assert sorted(collect_rows(warehouse.zones.read())) == [
            (1, "Île", ' Pier "4", East\\', ""),
            (2, "", "two\nlines", ""),
        ]

    @pytest.mark.parametrize(
        "rows", ["1,a,b,c\n1,d,e,f\n", ",a,b,c\n", "one,a,b,c\n", "1,a\n"]
    )
    def test_invalid_file_leaves_dimension_unchanged(self, warehouse, tmp_path, rows):
        (tmp_path / "good.csv").write_text(ZONE_HEADER + "7,a,b,c\n")
        (tmp_path / "bad.csv").write_text(ZONE_HEADER + rows)
        load_zone_file(tmp_path / "good.csv", warehouse)
        with pytest.raises(Exception, match="repeated|FAILED_READ_FILE"):
            load_zone_file(tmp_path / "bad.csv", warehouse)
        assert collect_rows(warehouse.zones.read()) == [(7, "a", "b", "c")]


class TestStaging:
    @pytest.fixture
    def files(self, tmp_path):
        """Write two identically named files differing in column order, case, type width and count."""
        tables = {
            "old": pa.table(
                {"riders": pa.array([1, 1], pa.int32()), "fee": [0.5, 0.5]}
            ),
            "new": pa.table({"Fee": [1.5], "riders": [2**40], "toll": [7.0]}),
        }
        for name, table in tables.items():
            (tmp_path / name).mkdir()
            pq.write_table(table, tmp_path / name / "trips 1.parquet")
        return [(str(tmp_path / name / "trips 1.parquet"), "yellow") for name in tables]

    def test_appends_new_files_and_skips_staged_files(self, spark, warehouse, files):
        assert append_staging(spark, files[:1], warehouse.staging_path) == files[:1]
        assert append_staging(spark, files, warehouse.staging_path) == files[1:]
        assert append_staging(spark, files, warehouse.staging_path) == []
        staged_rows = collect_rows(
            warehouse.staging("yellow").read(), "run_no", "riders", "fee", "toll"
        )
        assert staged_rows == [
            (1, 1, 0.5, None),
            (1, 1, 0.5, None),
            (2, 2**40, 1.5, 7.0),
        ]

    def test_skips_staged_file_given_equivalent_path(self, spark, warehouse, files):
        append_staging(spark, files[:1], warehouse.staging_path)
        equivalent_path = "file://" + files[0][0].replace("/old/", "/new/../old/")
        assert (
            append_staging(spark, [(equivalent_path, "yellow")], warehouse.staging_path)
            == []
        )

    def test_retry_after_interruption_does_not_duplicate_rows(
        self, spark, warehouse, files
    ):
        manifest = [*files, (files[0][0], "green")]
        with stopped_at(Location, "move_to", call=2):
            append_staging(spark, manifest, warehouse.staging_path)
        append_staging(spark, manifest, warehouse.staging_path)
        assert [
            warehouse.staging(name).read().count() for name in ("yellow", "green")
        ] == [3, 2]

    def test_accepts_new_part_files_but_rejects_modified_ones(
        self, spark, warehouse, tmp_path
    ):
        month_dir = tmp_path / "month.parquet"
        manifest = [(str(month_dir), "yellow")]
        for part_name, trip_count in (("a", 2), ("b", 5)):
            write_parquet_file(month_dir / part_name, [trip()] * trip_count)
            assert append_staging(spark, manifest, warehouse.staging_path) == manifest
        write_parquet_file(month_dir / "a", [trip(vendor_id=i) for i in range(9)])
        with pytest.raises(ValueError, match="has changed"):
            append_staging(spark, manifest, warehouse.staging_path)
        assert warehouse.staging("yellow").read().count() == 7

    def test_reads_many_files_with_one_scan_per_schema(self, spark, tmp_path):
        paths = [tmp_path / f"{i}.parquet" for i in range(200)]
        for i, path in enumerate(paths):
            pq.write_table(pa.table({"riders": [i if i % 2 else float(i)]}), path)
        trips_df = scans.scan_trip_files(spark, paths)
        assert get_formatted_plan(trips_df).count("ReadSchema") == 2
        assert sorted(collect_rows(trips_df)) == [(i,) for i in range(200)]

    def test_files_can_be_staged_in_a_database(self, spark, database, files):
        append_staging_to_database(spark, files, database)
        staged_df = open_table(spark, f"{database}#yellow").read()
        assert sorted(collect_rows(staged_df)) == [
            (1, 0.5, None),
            (1, 0.5, None),
            (2**40, 1.5, 7.0),
        ]


class TestFolders:
    def test_missing_fact_table_is_empty_but_missing_source_raises(
        self, spark, tmp_path
    ):
        fact_df = scans.scan_fact(spark, tmp_path / "nothing")
        assert fact_df.isEmpty() and fact_df.columns == FACT_TRIPS_SCHEMA.names
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            open_table(spark, tmp_path / "nothing", RAW_TRIPS_SCHEMA).read()

    def test_overwrite_rejects_non_table_directory(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("keep")
        with pytest.raises(FileExistsError, match="notes.txt"):
            open_table(spark, tmp_path, RAW_TRIPS_SCHEMA).overwrite(
                make_raw_df(spark, [trip()])
            )
        assert (tmp_path / "notes.txt").exists()

    def test_source_columns_resolve_by_name(self, spark, tmp_path):
        table = pq.read_table(
            write_parquet_file(tmp_path / "ordered.parquet", [trip()])
        )
        pq.write_table(
            table.select(table.column_names[::-1]), tmp_path / "reversed.parquet"
        )
        source = open_table(spark, tmp_path / "reversed.parquet", RAW_TRIPS_SCHEMA)
        assert_same_rows(source.read(), make_raw_df(spark, [trip()]))

    def test_empty_partition_directory_does_not_advance_latest_date(
        self, spark, warehouse
    ):
        warehouse.fact.append(make_fact_df(spark, [trip("2024-01-10"), trip(None)]))
        (warehouse.fact.folder / "pickup_date=2024-02-01").make_folder()
        assert warehouse.fact.latest_date() == date(2024, 1, 10)
        february_df = make_fact_df(spark, [trip("2024-02-01")])
        assert warehouse.fact.add_dates(february_df) == [warehouse.fact.latest_date()]
        with pytest.raises(FileExistsError):
            warehouse.fact.add_dates(february_df)

    def test_rejects_source_with_missing_column(self, spark, tmp_path):
        make_raw_df(spark, [trip()]).drop("total_amount").write.parquet(
            str(tmp_path / "source")
        )
        with pytest.raises(ValueError, match="lacks the columns total_amount"):
            open_table(spark, tmp_path / "source", RAW_TRIPS_SCHEMA).read()

    @pytest.mark.parametrize(
        "faulty, column",
        [(0, "taxi_type"), (1, "pickup_datetime"), (2, "total_amount")],
    )
    def test_load_fails_when_any_file_is_missing_a_column(
        self, spark, warehouse, faulty, column
    ):
        source_dir = Path(warehouse.folder.path) / "source"
        full_table = make_arrow_table([trip()])
        source_dir.mkdir(parents=True)
        for i in range(3):
            table = full_table.drop_columns(column) if i == faulty else full_table
            pq.write_table(table, source_dir / f"{i}.parquet")
        with pytest.raises(
            Exception, match=f"{faulty}.parquet lacks the columns? {column}"
        ):
            backfill_fact_trips(
                open_table(spark, source_dir, RAW_TRIPS_SCHEMA).read(), warehouse.fact
            )
        assert warehouse.fact.read().isEmpty()

    def test_overwrite_preserves_existing_rows_on_task_failure(self, spark, warehouse):
        table = warehouse.raw_copy
        trips_df = make_raw_df(spark, [trip()] * 4)
        table.overwrite(trips_df)
        with pytest.raises(Exception, match="lost"):
            table.overwrite(
                with_columns(
                    trips_df.repartition(2), extra="double(raise_error('lost'))"
                )
            )
        assert_same_rows(table.read(), trips_df)

    @pytest.mark.parametrize(
        "step, call", [("touch", 2), ("move_to", 2), ("move_to", 3)]
    )
    def test_next_write_completes_interrupted_overwrite(
        self, spark, warehouse, step, call
    ):
        table = warehouse.raw_copy
        table.overwrite(make_raw_df(spark, [trip(vendor_id=9)]))
        with stopped_at(Location, step, call):
            table.overwrite(make_raw_df(spark, [trip()] * 40).repartition(2))
        with pytest.raises(RuntimeError, match="not finished"):
            table.read()
        table.append(make_raw_df(spark, [trip()]))
        assert collect_rows(table.read(), "vendor_id") == [(1,)] * 41

    def test_discovers_source_partition_columns(self, spark, tmp_path):
        raw_df = make_raw_df(spark, [trip(), trip(taxi_type="green")])
        raw_df.write.partitionBy("taxi_type").parquet(str(tmp_path / "source"))
        source = open_table(spark, tmp_path / "source", RAW_TRIPS_SCHEMA)
        assert_same_rows(source.read().select(*raw_df.columns), raw_df)
        assert collect_rows(source.read_at_least(1), "taxi_type") in (
            [("green",)],
            [("yellow",)],
        )

    def test_multi_file_append_writes_all_rows(self, spark, warehouse):
        raw_df = make_raw_df(spark, [trip(vendor_id=i) for i in range(200)])
        warehouse.raw_copy.append_once(raw_df.repartition(50, "vendor_id"), "many")
        assert_same_rows(warehouse.raw_copy.read(), raw_df)

    @pytest.mark.parametrize(
        "step, call", [("touch", 1), ("move_to", 2), ("move_to", 3)]
    )
    def test_append_once_is_idempotent_after_interruption(
        self, spark, warehouse, step, call
    ):
        warehouse.fact.append(make_fact_df(spark, [trip("2024-01-11")]))
        batch_df = make_fact_df(
            spark, [trip("2024-01-10"), trip("2024-01-11"), trip("2024-01-11")]
        )
        with stopped_at(Location, step, call):
            warehouse.fact.append_once(batch_df, "late/1.parquet")
        warehouse.fact.append_once(batch_df, "late/1.parquet")
        assert not warehouse.fact.append_once(batch_df, "late/1.parquet")
        assert count_trips_per_day(warehouse.fact.read()) == {
            "2024-01-10": 1,
            "2024-01-11": 3,
        }


class TestCopy:
    def test_small_source_is_copied_in_full(self, spark, awkward_dir):
        assert_same_rows(
            queries.copy_raw_sample(spark, awkward_dir), read_raw(spark, awkward_dir)
        )

    def test_large_source_copy_is_capped_at_row_limit(self, spark, large_dir):
        sample_df = queries.copy_raw_sample(spark, large_dir)
        assert sample_df.count() == 100_000
        assert sample_df.exceptAll(read_raw(spark, large_dir)).isEmpty()

    def test_samples_without_replacement(self, spark, awkward_dir):
        raw_df = read_raw(spark, awkward_dir)
        sample_df = take_sample(raw_df, 1000)
        assert sample_df.count() == 1000
        assert sample_df.exceptAll(raw_df).isEmpty()

    def test_reads_only_as_many_files_as_needed(self, spark, warehouse, tmp_path):
        for i in range(20):
            write_parquet_file(tmp_path / "a source" / f"{i:02}.parquet", [trip()] * 10)
        source = open_table(spark, tmp_path / "a source", RAW_TRIPS_SCHEMA)
        assert len(source.read_at_least(25).inputFiles()) == 8
        sinks.copy_sample(source, warehouse.raw_copy, n=25)
        assert warehouse.raw_copy.read().count() == 25


class TestRelational:
    def test_date_filter_is_pushed_down_to_database(self, spark, database):
        included_pickups = ("2024-03-10", "2024-03-10 02:30:00.5")
        excluded_pickups = ("2024-03-09 23:59:59.999999", "2024-03-11", None)
        trips = [
            trip(pickup, taxi_type=None)
            for pickup in included_pickups + excluded_pickups
        ]
        table = open_table(spark, f"{database}#trips_raw", RAW_TRIPS_SCHEMA)
        table.overwrite(make_raw_df(spark, trips))
        day_df = scans.extract_day(table.read(), date(2024, 3, 10))
        assert_same_rows(day_df, make_raw_df(spark, trips[: len(included_pickups)]))
        assert "*GreaterThanOrEqual(pickup_datetime" in get_formatted_plan(day_df)
        assert "*LessThan(pickup_datetime" in get_formatted_plan(day_df)

    def test_copy_sample_overwrites_table_in_another_database(self, spark, database):
        partition_options = {
            "partitionColumn": "vendor_id",
            "lowerBound": "0",
            "upperBound": "9",
        }
        source = open_table(
            spark,
            f"{database}#trips",
            RAW_TRIPS_SCHEMA,
            {**partition_options, "numPartitions": "3"},
        )
        source.overwrite(make_raw_df(spark, [trip(vendor_id=i) for i in range(9)]))
        replica = open_table(
            spark, database.replace("memory:", "memory:r") + "#copy", RAW_TRIPS_SCHEMA
        )
        sinks.copy_sample(source, replica, n=20)
        assert_same_rows(replica.read(), source.read())
        sinks.copy_sample(source, replica, n=4)
        assert replica.read().count() == 4

    def test_cleaned_trips_are_appended_in_batches(self, spark, database):
        table = open_table(spark, f"{database}#fact_trips", FACT_TRIPS_SCHEMA)
        fact_df = make_fact_df(spark, [trip(fare_amount=math.nan)] * 5)
        sinks.append_fact(fact_df, table, batch_size=2)
        sinks.append_fact(fact_df, table, batch_size=2)
        assert_same_rows(table.read(), fact_df.union(fact_df))

    def test_jdbc_url_requires_table_name(self, spark, database):
        with pytest.raises(ValueError, match="table's name"):
            open_table(spark, database)
