"""Tests for zipped GTFS feeds. The hand-built archives, including corrupt ones, are synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tarnhouse import schemas
from tarnhouse.analytics import feeds
from tarnhouse.plans import transit
from tarnhouse.reports import REPORTS
from tarnhouse.sources import gtfs, timetable
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.samples import make_april_datetime, make_feed_archive

STOPS_HEADER = "stop_id,stop_lat,stop_lon\n"


@pytest.fixture
def downloads(table):
    def build(*rows):
        archive_rows = [
            (i, run_at, feed, 200, body) for i, (run_at, feed, body) in enumerate(rows)
        ]
        return table(schemas.GTFS_ARCHIVES, *archive_rows)

    return build


def typed(spark, target, entity):
    return timetable.read_typed_records(
        gtfs.list_landed_tables(spark, target), target, entity
    )


def test_rerun_overwrites_only_entities_in_the_archive(spark, downloads, target):
    full_archive = make_feed_archive(
        stops=STOPS_HEADER + "1,50,14.4", routes="route_type,route_id\n3,007\nbus,008"
    )
    gtfs.land_feeds(
        downloads(
            (make_april_datetime(1), "a/b", full_archive),
            (make_april_datetime(1), "01", full_archive),
        ),
        target,
    )
    stops_only = make_feed_archive(stops="﻿stop_lat,stop_id\r\n\r\nnorth,02\r\n")
    gtfs.land_feeds(downloads((make_april_datetime(1, 9), "a/b", stops_only)), target)

    stops = typed(spark, target, "stops")
    assert_rows_equal(
        stops.select("feed", "stop_id", "stop_lat", "stop_lon", "_ingested_at"),
        [
            ("a/b", "02", None, None, make_april_datetime(1, 9)),
            ("01", "1", 50.0, 14.4, make_april_datetime(1)),
        ],
    )
    routes = typed(spark, target, "routes").filter("feed = 'a/b'")
    assert_rows_equal(
        routes.select("route_id", "route_type"), [("007", 3), ("008", None)]
    )


def make_stops_archive(count):
    return make_feed_archive(
        stops="stop_id\n" + "\n".join(map(str, range(1, count + 1)))
    )


def test_large_table_is_written_and_read_as_multiple_part_files(
    spark, downloads, target
):
    gtfs.land_feeds(
        downloads((make_april_datetime(1), "a", make_stops_archive(550_000))), target
    )
    parts = [
        pq.ParquetFile(path).read() for path in Path(target).glob("stops/*/*/*.parquet")
    ]
    assert len(parts) == 6
    assert all(part["stop_id"].cast("int64").equals(part["_line"]) for part in parts)
    table_stats = gtfs.describe_stored_tables(spark, target)
    assert_rows_equal(
        table_stats.select("row_count", "filled_cells"), [(550_000, 550_000)]
    )

    stops = typed(spark, target, "stops").selectExpr(
        "int(stop_id)", "spark_partition_id()"
    )
    stop_ids, partition_ids = stops.toArrow().columns
    assert (
        sorted(stop_ids.to_pylist()) == list(range(1, 550_001))
        and len(partition_ids.unique()) > 1
    )


def test_smaller_rerun_leaves_no_stale_rows_in_part_files(spark, downloads, target):
    for hour, count in ((1, 250_000), (2, 150_000), (3, 0)):
        gtfs.land_feeds(
            downloads((make_april_datetime(1, hour), "a/b", make_stops_archive(count))),
            target,
        )
        expected = [(make_april_datetime(1, hour), count)] if count else []
        for stops in (
            typed(spark, target, "stops"),
            spark.read.parquet(f"{target}/stops"),
        ):
            assert_rows_equal(stops.groupBy("_ingested_at").count(), expected)


def test_ledger_entry_without_parts_is_read_as_single_file(
    spark, downloads, target, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(gtfs, "_PARTS", {})
        gtfs.land_feeds(
            downloads((make_april_datetime(1), "a", make_stops_archive(2))), target
        )
    assert_rows_equal(typed(spark, target, "stops").select("stop_id"), [("1",), ("2",)])


def test_corrupt_archive_is_reported_and_not_written(spark, downloads, target):
    valid_zip = make_feed_archive(stops=STOPS_HEADER + "1,50,14.4")
    corrupt_zips = [
        b"<html>",
        None,
        valid_zip[:-30],
        valid_zip.replace(b"1,50", b"2,50"),
    ]
    _, problems = gtfs.land_feeds(
        downloads(*[(make_april_datetime(1), "a", body) for body in corrupt_zips]),
        target,
    )
    assert_rows_equal(
        problems.select("problem"),
        [("the body is not a readable ZIP",)] * len(corrupt_zips),
    )
    assert gtfs.describe_stored_tables(spark, target).isEmpty()


def test_schemas_are_preserved_and_parse_errors_reported_per_feed(downloads, target):
    stops_by_feed = {
        "plain": "Stop_ID,extra\n01,x",
        "wide": ",".join(f"c{number}" for number in range(21_000)) + "\n1",
        "quote": 'stop_id\n1\n"2\n3',
        "latin": b"stop_id\nPlze\xf2\n2",
    }
    archives = [
        (make_april_datetime(1), feed, make_feed_archive(stops=text))
        for feed, text in stops_by_feed.items()
    ]
    tables, problems = gtfs.land_feeds(downloads(*archives), target)
    assert dict(tables[["feed", "row_count"]].collect()) == dict(
        plain=1, wide=1, quote=2, latin=2
    )
    assert dict(
        problems.filter("problem LIKE 'stops%'")[["feed", "problem"]].collect()
    ) == {
        "quote": "stops.txt has a quote that is not closed",
        "latin": "stops.txt has bytes that are not UTF-8",
    }
    columns = pq.read_schema(
        f"{target}/stops/feed=plain/ingest_date=2025-04-01/data.parquet"
    ).names
    assert [name for name in columns if not name.startswith("_")] == [
        "Stop_ID",
        "extra",
    ]


def test_typed_write_flags_invalid_values_and_overwrites_only_given_feeds(
    spark, downloads, tmp_path
):
    def ingest(*archives):
        tables = gtfs.land_feeds(downloads(*archives), f"{tmp_path}/landed").rows
        timetable.write_typed_tables(tables, f"{tmp_path}/landed", str(tmp_path))

    header = "stop_sequence,Trip_ID,arrival_time,stop_id,stop_id\n"
    archive = make_feed_archive(
        stop_times=header + "3.0,t,25:00:00,NA,x\n1.5,t,8:60:00, 01"
    )
    ingest(*[(make_april_datetime(1), feed, archive) for feed in ("kept", "emptied")])
    ingest((make_april_datetime(1, 9), "emptied", make_feed_archive(stop_times=header)))
    stop_times = timetable.typed_table(spark, str(tmp_path), "stop_times").read()
    assert_rows_equal(
        stop_times.drop("departure_time", "_ingested_at", "ingest_date"),
        [
            (None, "25:00:00", "NA", 3, "kept", ""),
            (None, None, " 01", None, "kept", "arrival_time,stop_sequence"),
        ],
    )


def test_typed_timetable_matches_brute_force(spark, medium_dir):
    entity_schemas = {
        entity: schemas.INPUT_TABLES[f"gtfs_{entity}"] for entity in timetable.ENTITIES
    }
    actual = REPORTS["gtfs_typed_timetable"](spark, medium_dir)
    expected = brute_force.read_typed_timetable(medium_dir, entity_schemas)
    columns = actual.columns
    assert_rows_equal(actual, [tuple(map(row.get, columns)) for row in expected])


def test_trip_in_two_services_is_counted_once_per_day(downloads):
    calendar = "service_id,monday,tuesday,start_date,end_date\n"
    calendar += (
        "a,1,1,20250407,20250408\nb,1,0,20250401,20250414\nc,1,1,20250431,20250501"
    )
    archive = make_feed_archive(
        calendar=calendar, trips="trip_id,service_id\n1,a\n1,b\n2,a\n2,a\n,b"
    )
    assert_rows_equal(
        feeds.count_trips_per_day(
            downloads((make_april_datetime(1), "x", archive))
        ).drop("feed"),
        [(date(2025, 4, 7), 2, 2), (date(2025, 4, 8), 1, 2), (date(2025, 4, 14), 1, 1)],
    )


def test_stored_tables_match_brute_force(spark, medium_dir):
    tables = {}
    for download in brute_force.read_valid_archives(medium_dir):
        for entity, (header, *records) in download["members"].items():
            non_empty_cells = sum(field != "" for record in records for field in record)
            stats = (
                download["archive_id"],
                ",".join(sorted(header)),
                len(records),
                non_empty_cells,
            )
            tables[download["feed"], download["run_at"].date(), entity] = stats
    expected = [(*key, *stats) for key, stats in tables.items()]
    assert_rows_equal(REPORTS["ingest_gtfs_feeds"](spark, medium_dir), expected)


def test_download_problems_match_brute_force(spark, medium_dir):
    problem_counts = {
        row["archive_id"]: 1
        for row in brute_force.read_rows(medium_dir, "gtfs_archives")
    }
    for download in brute_force.read_valid_archives(medium_dir):
        problem_counts[download["archive_id"]] = len(brute_force.ENTITIES) - len(
            download["members"]
        )
    actual = (
        REPORTS["gtfs_download_problems"](spark, medium_dir)
        .groupBy("archive_id")
        .count()
    )
    assert_rows_equal(
        actual,
        [(archive_id, count) for archive_id, count in problem_counts.items() if count],
    )


def get_service_dates(service: dict) -> list[date]:
    bounds = [service["start_date"], service["end_date"]]
    try:
        start, end = (
            datetime.strptime(text, "%Y%m%d").date()
            for text in bounds
            if len(text) == 8
        )
    except ValueError:
        return []
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [
        day
        for day in days
        if service[f"{day:%A}".lower()] == "1" and service["service_id"]
    ]


def test_scheduled_trips_match_brute_force(spark, medium_dir):
    expected = []
    for feed, members in brute_force.get_latest_feeds(medium_dir).items():
        services_by_date = defaultdict(set)
        for service in members["calendar"]:
            for day in get_service_dates(service):
                services_by_date[day].add(service["service_id"])
        for day, services in services_by_date.items():
            trips = {
                trip["trip_id"]
                for trip in members["trips"]
                if trip["service_id"] in services
            }
            expected.append((feed, day, len(services), len(trips - {""})))
    assert_rows_equal(REPORTS["scheduled_trips_per_day"](spark, medium_dir), expected)


def test_transfer_clusters_match_brute_force(spark, medium_dir):
    expected = []
    for feed, members in brute_force.get_latest_feeds(medium_dir).items():
        stops = {stop["stop_id"] for stop in members["stops"]} - {""}
        allowed_transfers = [
            row for row in members["transfers"] if row["transfer_type"] != "3"
        ]
        edges = [(row["from_stop_id"], row["to_stop_id"]) for row in allowed_transfers]
        component_ids = brute_force.find_connected_components(
            [edge for edge in edges if stops.issuperset(edge)]
        )
        clusters = {stop: component_ids.get(stop, stop) for stop in stops}
        sizes = Counter(clusters.values())
        expected += [
            (feed, stop, cluster, sizes[cluster]) for stop, cluster in clusters.items()
        ]
    assert_rows_equal(REPORTS["transfer_clusters"](spark, medium_dir), expected)
