import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tarnhouse.functions import fingerprints, json_values, numbers, text, times
from tests.compare import assert_rows_equal, collect_rows

PARSER_CASES = {
    text.parse_number: {
        " -1.5 ": -1.5,
        ".5": 0.5,
        "7.": 7.0,
        "+2e3": 2000.0,
        **dict.fromkeys(["1,5", "NaN", "inf", "1d", "0x10", "1e999", "", None]),
    },
    text.parse_whole_number: {
        "3.0": 3,
        "\t-4 ": -4,
        "-2147483648": -(2**31),
        **dict.fromkeys(["3.5", "2147483648", "two", "1f", None]),
    },
    text.parse_integer: {
        "2022": 2022,
        **dict.fromkeys(["2022.5", "2022Q1", "99999999999"]),
    },
    text.strip: {"\t a b \r\n": "a b", "": ""},
    times.parse_iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-1-5", "2024", "2024-01-05 ", "0000-01-01"]
        ),
    },
    times.parse_compact_date: {
        "20250401": date(2025, 4, 1),
        **dict.fromkeys(["20250431", "2025-04-01", "2025041", None]),
    },
    times.parse_wall_clock: {
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "2025-04-01T03:00:09+02:00": datetime(2025, 4, 1, 3, 0, 9),
        **dict.fromkeys(["2025-04-01T25:00", "2025", "noon"]),
    },
    times.parse_timetable_seconds: {
        "8:00:00": 28800,
        "25:01:02": 90062,
        **dict.fromkeys(
            ["8:60:00", "8:00", "100:00:00", " 8:00:00", "8:00:00\n", "--:--"]
        ),
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_parsers_accept_only_valid_formats(table, parse):
    df = table({"text": "string"}, *zip(PARSER_CASES[parse]))
    assert (
        dict(collect_rows(df.select("text", parse(col("text"))))) == PARSER_CASES[parse]
    )


def test_money_sum_keeps_six_decimal_places_across_magnitudes(table):
    amounts = {
        0.1 + 0.2: "0.3",
        -1.0000016: "-1.000002",
        0.0: "0",
        4.5e15: "4500000000000000",
    }
    result_df = (
        table({"x": "double"}, *zip(amounts))
        .groupBy("x")
        .agg(numbers.money_sum(col("x")))
    )
    assert dict(collect_rows(result_df)) == {
        amount: Decimal(expected) for amount, expected in amounts.items()
    }


def test_money_sum_is_exact_regardless_of_partitioning(table):
    rng = random.Random(4)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits)) / 10**6
        for digits in [*range(16)] * 50
    ]
    df = table({"x": "double"}, *zip(map(float, amounts)), (None,))
    for num_partitions in (1, 7):
        total_df = df.repartition(num_partitions).agg(numbers.money_sum(col("x")))
        assert collect_rows(total_df) == [(sum(amounts),)]


def test_rounded_quotient_avoids_double_rounding(table):
    rng = random.Random(1)
    pairs = [(Decimal("0.014999"), 3), (Decimal("1.005"), 1), (Decimal("-1.005"), 1)]
    pairs += [
        (Decimal(rng.randrange(10**7)) / 1000, rng.randint(1, 40)) for _ in range(2000)
    ]
    df = table({"a": "decimal(38,6)", "b": "bigint"}, *pairs, (Decimal(1), 0))
    expected = [
        float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)) for a, b in pairs
    ]
    result_df = df.select(numbers.rounded_quotient(col("a"), col("b"), 2))
    assert collect_rows(result_df) == list(zip([*expected, None]))


def test_folder_names_are_safe_short_and_distinct(table):
    names = [
        "a.csv",
        "_a.csv",
        "a b.csv",
        "a_b.csv",
        "a/b.csv",
        "ž" * 300,
        "ž" * 301,
        "",
        "..",
    ]
    df = table({"name": "string"}, *zip(names))
    folders = [
        folder
        for (folder,) in collect_rows(df.select(text.to_folder_name(col("name"))))
    ]
    assert folders[0] == "a.csv"
    assert len(set(folders)) == len(names)
    assert all(
        folder.isascii() and "/" not in folder and len(folder) < 130
        for folder in folders
    )


def test_header_names_are_made_unique(table):
    header_df = table({"names": "array<string>"}, (["a", "", "a", "a#3", "feed"],))
    result_df = header_df.select(text.make_names_unique(col("names"), taken=["feed"]))
    assert collect_rows(result_df) == [(["a", "#2", "a#3", "a#3#4", "feed#5"],)]


def test_parse_json_rejects_malformed_documents(table):
    valid = ['{"a": 1}', " [] \n"]
    malformed = [
        '{"a": 1} x',
        '{"a": 1}}',
        "[1],[2]",
        '{"a": 1',
        "{'a': 1}",
        "[NaN]",
        "",
        None,
    ]
    df = table({"body": "string"}, *zip(valid + malformed))
    parsed_df, value = json_values.parse_json(df, "body")
    assert_rows_equal(parsed_df.filter(value.is_present()).select("body"), zip(valid))


def test_detects_json_value_types(table):
    cases = [
        ("7", 7.0, False, False),
        ("-0.1", -0.1, False, False),
        ("2.5e-3", 0.0025, False, False),
        *[
            (scalar, None, False, False)
            for scalar in ('"7"', '"{}"', '"[]"', "true", "null")
        ],
        *[(obj, None, True, False) for obj in ("{}", '{"any": [1]}')],
        *[
            (array, None, False, True)
            for array in ("[]", "[7]", '[{}, [1], "x", null]')
        ],
    ]
    df = table({"body": "string"}, *[case[:1] for case in cases])
    parsed_df, value = json_values.parse_json(df, "body")
    result_df = parsed_df.select(
        "body", value.as_number(), value.is_object(), value.is_array()
    )
    assert_rows_equal(result_df, cases)


def test_multiset_fingerprint_ignores_only_row_order(table):
    multisets = {
        "plain": [("x", None), ("y", "z")],
        "reordered": [("y", "z"), ("x", None)],
        "null moved": [(None, "x"), ("y", "z")],
        "empty text": [("x", ""), ("y", "z")],
        "repeated": [("x", None), ("y", "z"), ("y", "z"), ("y", "z")],
    }
    df = table(
        dict.fromkeys(["bag", "a", "b"], "string"),
        *[(name, *row) for name, rows in multisets.items() for row in rows],
    )
    fingerprint = fingerprints.multiset_fingerprint(["a", "b"])
    actual = dict(collect_rows(df.groupBy("bag").agg(fingerprint)))
    assert actual["plain"] == actual["reordered"]
    assert len(set(actual.values())) == 4
