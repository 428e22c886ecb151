"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from tarnhouse.llm import crosscheck_sql, queries, url_filter
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import fetch_sql_rows, with_conflicting_columns


@pytest.fixture
def judge(table):
    def run(urls, columns, rules=queries.SITE_RULES, **options):
        pages = table(
            {"page_id": "bigint", "url": "string"}, *[(None, url) for url in urls]
        )
        return collect_rows(
            url_filter.judge(with_conflicting_columns(pages), rules, **options)[columns]
        )

    return run


def test_site_rules_for_stored_pages_match_sql(spark, large_dir):
    verdicts = queries.url_verdicts(spark, large_dir)
    expected = fetch_sql_rows(crosscheck_sql.MATCHING_SITE_RULES, large_dir)
    assert_rows_equal(verdicts.select("page_id", "host", "path", "rule"), expected)


def test_longest_matching_rule_overrides_shorter_rules_and_terms(judge):
    www = "www.example.com"
    cases = {
        "https://A.Example.COM/en/1?q#f": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        f"http://{www}/en/xxx": (www, "/en/xxx", f"{www}/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://Ä.net:80/es/": ("Ä.net:80", "/es/", None, "allow"),
        "x\n://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "example.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judge(cases, ["host", "path", "rule", "verdict"]) == list(cases.values())


def test_blocks_on_one_strict_or_two_distinct_soft_terms(judge):
    cases = {
        "http://a.example/free-PORN2": ("block", ["porn"], ["free"]),
        "http://a.example/%78xx": ("block", ["xxx"], []),
        "http://casino-win.example/": ("block", [], ["casino", "win"]),
        "http://casino.example/casino/casino": ("allow", [], ["casino"]),
        "http://essex.example/alphabet/specialist/winter/betä": ("allow", [], []),
        "http://a.example/" + "long/" * 200_000 + "viagra": ("block", ["viagra"], []),
        "bets": ("allow", [], ["bets"]),
    }
    assert judge(cases, ["verdict", "strict_terms", "soft_terms"]) == list(
        cases.values()
    )


def test_custom_vocabulary_empty_inputs_and_invalid_rules(judge):
    urls = ["http://x.example/red-green", "http://x.example/red-green-blue"]
    custom_vocab = url_filter.Vocabulary((), ("Red", "green", "blue"), soft_limit=3)
    assert judge(urls, ["verdict"], {}, vocabulary=custom_vocab) == [
        ("allow",),
        ("block",),
    ]
    empty_vocab = url_filter.Vocabulary((), ())
    assert judge(urls, ["verdict"], {}, vocabulary=empty_vocab) == [("allow",)] * 2
    assert judge([], ["verdict"]) == []
    with pytest.raises(ValueError, match="must say"):
        judge([], [], {("com", "/"): "maybe"})
