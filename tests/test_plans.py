"""Tests that stateful jobs produce the same tables after a restart, a replay or out-of-order input."""

from datetime import date

import pytest

from tarnhouse import schemas
from tarnhouse.plans import economy, stop_history
from tarnhouse.storage.table import Table
from tests.compare import assert_rows_equal
from tests.samples import (
    make_april_datetime,
    make_weather_response,
    figures,
    make_indicator_response,
    make_stop,
)


@pytest.mark.parametrize("order", [(1, 2), (2, 1, 2)])
def test_upsert_revisions_is_order_independent(spark, table, target, order):
    snapshots = {
        1: figures("CZ", 2020, make_april_datetime(1), gdp_usd=9, population=5),
        2: figures("CZ", 2020, make_april_datetime(2), gdp_usd=3, population=None) * 2,
    }
    for day in order:
        economy.upsert_revisions(
            table(schemas.INDICATOR_VALUES, *snapshots[day]), target
        )
    assert_rows_equal(
        economy.current_indicators_table(spark, target)
        .read()
        .drop("country_code", "year"),
        [
            ("GDP_USD", 3.0, make_april_datetime(1), make_april_datetime(2)),
            ("POPULATION", 5.0, make_april_datetime(1), make_april_datetime(1)),
        ],
    )


@pytest.fixture
def weekly_stops(table):
    zones_by_stop = {
        "steady": "AAAA",
        "changes": "ABBB",
        "returns": "A-A-",
        "opens": "---A",
    }
    rows = [
        make_stop(stop_id, zone_id=zone, _ingested_at=make_april_datetime(week))
        for stop_id, weekly_zones in zones_by_stop.items()
        for week, zone in enumerate(weekly_zones, 1)
        if zone != "-"
    ]
    return table(
        schemas.GTFS_STOPS, *rows, make_stop(None, _ingested_at=make_april_datetime(1))
    )


def test_merge_rejects_snapshot_older_than_history(table, target):
    older_df, newer_df = (
        table(schemas.GTFS_STOPS, make_stop("1", _ingested_at=make_april_datetime(day)))
        for day in (1, 2)
    )
    stop_history.merge_snapshots(newer_df, target)
    with pytest.raises(ValueError, match="older"):
        stop_history.merge_snapshots(older_df, target)
