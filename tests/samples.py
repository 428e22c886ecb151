"""Builders for small test inputs. All location, product and numeric data is synthetic."""

import io
import json
import zipfile
from contextlib import contextmanager
from datetime import date, datetime

import pytest

SALES_HEADER = "sale_date,country_code,city,product_category,product_name,quantity,unit_price,currency"
LOADED_AT = datetime(2024, 4, 1, 12)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at(owner: object, name: str, when=lambda *args, **kwargs: True):
    """Crash on the first ``owner.name`` call matching ``when`` and assert that the block raises."""
    original = getattr(owner, name)

    def crash_on_match(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, crash_on_match)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def make_march_date(day: int) -> date:
    return date(2024, 3, day)


def make_sale(**changes) -> dict:
    return {
        "sale_date": make_march_date(1),
        "country_code": "CZ",
        "city": "Prague",
        "product_category": "Food",
        "product_name": "Bread",
        "quantity": 1,
        "unit_price": 10.0,
        "currency": "EUR",
        "_filename": "a.csv",
        "_ingested_at": LOADED_AT,
    } | changes


def reading(**changes) -> dict:
    return {
        "city": "Prague",
        "country": "CZ",
        "timestamp": datetime(2024, 3, 1, 2),
        "temperature_c": 10.0,
        "_ingested_at": LOADED_AT,
    } | changes


def figures(
    country: str, year: int | None, ingested_at: datetime = LOADED_AT, **values
) -> list[tuple]:
    """Build one raw indicator row for each ``indicator_name=value`` argument."""
    return [
        (country, year, name.upper(), name, value, ingested_at)
        for name, value in values.items()
    ]


def make_stop(
    stop_id: str | None, lat: float | None = 50.0, lon: float | None = 14.4, **changes
) -> dict:
    return {
        "stop_id": stop_id,
        "stop_lat": lat,
        "stop_lon": lon,
        "_ingested_at": LOADED_AT,
    } | changes


def make_sales_csv(*lines: str, header: str = SALES_HEADER) -> bytes:
    return "\n".join([header, *lines, ""]).encode()


def make_feed_archive(**members: str | bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(f"{name}.txt", text)
    return buffer.getvalue()


def make_april_datetime(day: int, hour: int = 6) -> datetime:
    return datetime(2025, 4, day, hour)


def make_indicator_response(value: float, year: int = 2022) -> str:
    """Build an indicator API response body with a single value."""
    return json.dumps([{"page": 1}, [{"date": str(year), "value": value}]])


def make_weather_response(time: str, temperature: float) -> str:
    """Build a weather API response body."""
    return json.dumps({"current": {"time": time, "temperature_2m": temperature}})


def indicator_replies(*responses: tuple, indicator: str = "SP.POP.TOTL") -> list[tuple]:
    """Build a response row for each (run_at, status, body), all for the same country."""
    return [
        (i, run_at, "CZ", indicator, *response)
        for i, (run_at, *response) in enumerate(responses)
    ]


def weather_replies(*responses: tuple) -> list[tuple]:
    """Build a response row for each (run_at, status, body), all for the same city."""
    location = ("Prague", "CZ", 50.08, 14.44)
    return [
        (i, run_at, *location, *response)
        for i, (run_at, *response) in enumerate(responses)
    ]
