"""URL filtering: apply per-site allow/block rules, then fall back to a weighted term blocklist."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Any one of these terms flags a URL as adult content, gambling or pharmaceutical spam.
STRICT_TERMS = (
    "camgirl",
    "cialis",
    "hentai",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "xxx",
)

# Terms that also appear in legitimate URLs, but rarely together.
SOFT_TERMS = tuple("""
    ads adult bet bets betting bonus cash casino cheap click dating escort farm free jackpot loan
    loans lottery nude payday pharmacy pills poker prize replica sex sexy slots spam track win
    """.split())

_HITS_SCHEMA = "strict_terms array<string>, soft_terms array<string>"


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms: one ``strict`` or ``soft_limit`` distinct ``soft`` terms block a URL."""

    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    soft_limit: int = 2


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (ASCII-lowercased) and path.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from there
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    letters = "abcdefghijklmnopqrstuvwxyz"
    return translate(host, letters.upper(), letters), path


def match_terms(url: Column, vocabulary: Vocabulary = Vocabulary()) -> Column:
    """Return a struct of the sorted, distinct ``strict_terms`` and ``soft_terms`` in a URL.

    A single Aho-Corasick pass finds all terms in the percent-decoded, lowercased URL. A term only
    matches between non-letters, so ``essex`` and ``alphabet`` are not flagged.
    """
    strict = {term.lower() for term in vocabulary.strict}
    terms = (strict | {term.lower() for term in vocabulary.soft}) - {""}
    result_type = pa.struct(
        dict.fromkeys(("strict_terms", "soft_terms"), pa.list_(pa.string()))
    )

    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_url(raw_url: str | None) -> tuple[list[str], list[str]]:
            text = f" {unquote(raw_url or '').lower()} "
            matched = {
                term
                for end_idx, term in (automaton.iter(text) if terms else ())
                if not text[end_idx - len(term)].isalpha()
                and not text[end_idx + 1].isalpha()
            }
            return sorted(matched & strict), sorted(matched - strict)

        for urls in batches:
            yield pa.array(map(match_url, urls.to_pylist()), result_type)

    return arrow_udf(find_terms, _HITS_SCHEMA)(make_valid_utf8(url))


def judge(
    pages: DataFrame,
    rules: Mapping[tuple[str, str], str],
    vocabulary: Vocabulary = Vocabulary(),
    key: str = "page_id",
) -> DataFrame:
    """Return each row's ``key``, ``host``, ``path``, ``rule``, ``verdict`` and matched terms.

    ``rules`` maps (host, path prefix) pairs to ``ALLOW`` or ``BLOCK``. A rule matches its host and
    all subdomains. The longest matching rule applies, with ties broken by the longer host. If none
    matches, ``rule`` is null and the vocabulary determines the verdict.

    A null ``url`` is allowed. Rows are evaluated independently, without a shuffle, so null keys and
    duplicates are preserved.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW!r} or {BLOCK!r}")
    host, path = parse_host_and_path(col("url"))
    hits = match_terms(col("url"), vocabulary)
    parsed = pages.select(
        key, host.alias("host"), path.alias("path"), hits.alias("hits")
    )

    term_score = vocabulary.soft_limit * size("hits.strict_terms") + size(
        "hits.soft_terms"
    )
    term_verdict = when(term_score >= vocabulary.soft_limit, BLOCK).otherwise(ALLOW)
    verdict = coalesce("longest.verdict", term_verdict).alias("verdict")
    with_rule = parsed.withColumn("longest", _longest_matching_rule(rules))
    return with_rule.select(key, "host", "path", "longest.rule", verdict, "hits.*")


def _longest_matching_rule(rules: Mapping[tuple[str, str], str]) -> Column:
    dotted_host = concat(lit("."), "host")
    cases = []
    for host, path in sorted(
        rules, key=lambda rule: (-len("".join(rule)), -len(rule[0]))
    ):
        is_match = dotted_host.endswith(f".{host.lower()}") & col("path").startswith(
            path
        )
        rule, verdict = lit(host + path).alias("rule"), lit(rules[host, path]).alias(
            "verdict"
        )
        cases.append(when(is_match, struct(rule, verdict)))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))
