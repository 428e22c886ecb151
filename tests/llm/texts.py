"""Synthetic test texts and pure Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\u00a0break\u2003em\x1cseparator\x85next line",
    "İSTANBUL ΣΑΣ e\u0301 \u0301 😀 日本語\x00",
    "it's <|endoftext|> a<|startoftext|>b </s> 1234",
    "  two  spaces \n\n and\ttabs  ",
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row key id doc bytes start spans left size count copies copy weight rank kept verdict sketch "
    "group host path hits ids n_words n_tokens probability text_hash component_id dotted.name"
).split()


def generate_prose(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "ße", "an", "or", "ex"]
    lengths = (rng.randint(1, 4) for _ in range(word_count))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def generate_noisy_text(seed: int, word_count: int) -> str:
    return generate_prose(seed, word_count).replace(
        " ", random.Random(seed).choice([" | ", "$$$ ", "*** "])
    )


def with_conflicting_columns(df):
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def read_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def find_near_duplicate_components(texts: dict[int, str | None]) -> list[tuple]:
    """Find connected components using all-pairs Jaccard similarity and minimum ID propagation."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 4 * overlap >= 3 * len(shingles[a] | shingles[b])
    ]
    labels = {doc_id: doc_id for doc_id in shingles}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def remove_repeated_passages(rows: list[tuple], length: int) -> list[tuple]:
    """Remove every window of ``length`` bytes that occurs more than once in the corpus."""
    encoded = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        raw[pos : pos + length]
        for raw in encoded
        for pos in range(len(raw) - length + 1)
    )
    results = []
    for (doc_id, _), raw in zip(rows, encoded, strict=True):
        removal_mask = bytearray(len(raw))
        for pos in range(len(raw) - length + 1):
            if window_counts[raw[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        spans, pos = defaultdict(list), 0
        for is_removed, run in groupby(removal_mask):
            spans[is_removed].append(
                {"start": pos, "end": (pos := pos + len(list(run)))}
            )
        retained_bytes = b"".join(raw[span["start"] : span["end"]] for span in spans[0])
        results.append((doc_id, len(raw), spans[1], retained_bytes))
    return results
