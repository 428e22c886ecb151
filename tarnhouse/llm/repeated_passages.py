"""Exact substring deduplication of a corpus using a distributed sparse suffix array.

A *window* is any ``min_bytes`` consecutive bytes of a text. Sorting the suffix at every byte would
shuffle many times the corpus size, so candidates are pruned first, without losing any matches:

1. A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Equal
   windows have equal anchors, and adjacent windows usually share one. A *segment* is the bytes
   covered by a run of windows with the same anchor. Periodic text, such as a long row of dashes,
   yields consecutive identical segments; all are duplicates, and only the first is searched for.
2. Spark counts the anchors. Only segments with a non-unique anchor are extracted and shuffled.
3. For segments with the same anchor, two suffix arrays are built: one forward from the anchor and
   one backward. Two windows are equal if their common prefixes are long enough in both arrays.
4. A skewed anchor with too many segments for one group is salted across several. Each group emits
   its own matches and forwards one copy of each distinct segment. Those are searched again with
   longer, more selective anchors until no group is too large.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tarnhouse.llm.batches import (
    byte_sizes,
    flatten_bytes,
    map_chunks,
    map_groups,
    duplicate_mask,
    run_bounds,
)
from tarnhouse.llm.suffix_sort import sort_suffixes
from tarnhouse.llm.words import GOLDEN_RATIO_64, WORD_PATTERN
from tarnhouse.operators.joins import join_group_aggregates
from tarnhouse.operators.rows import union_all
from tarnhouse.storage.scratch import IntermediateTables, materialize

MIN_BYTES = 200
GROUP_SEGMENTS = 2048

# Texts are searched in overlapping pieces, each with at most this many windows.
_PIECE_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)

# Each search round divides the slack (window length minus anchor length) by this factor.
_SLACK_DIVISOR = 12

_ROW_KEY = ["doc", "checksum"]
_PIECE_KEY = [*_ROW_KEY, "start"]
_PIECE_SCHEMA = "doc bigint, checksum int, start int"


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_group: int = GROUP_SEGMENTS,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs elsewhere in the input.

    Returns each row's ``doc_id``, its UTF-8 size ``n_bytes``, the maximal removed ``spans`` as
    ``start`` and exclusive ``end``, and ``kept_bytes``, which may contain partial characters.

    All occurrences are removed, including overlapping ones within a text; matches never cross
    texts. Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows match each other. ``segments_per_group`` affects performance only.
    """
    rows = _with_spans(
        documents.select("doc_id", "text"), min_bytes, segments_per_group
    )
    encoded = _to_utf8_bytes(col("row.text"))
    return rows.select(
        "row.doc_id",
        octet_length(encoded).cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        _remove_spans(encoded, whole_characters=False).alias("kept_bytes"),
    )


def deduplicate_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_group: int = GROUP_SEGMENTS,
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_spans``, preserving all other columns.

    Partially removed characters are dropped, as are rows left with no words. Rows without a
    repeated passage are returned unchanged, including those with null or empty text.
    """
    rows = _with_spans(documents, min_bytes, segments_per_group)
    remaining = _remove_spans(
        col("row.text").cast("binary"), whole_characters=True
    ).cast("string")
    # Wrap the UDF in a generator so it runs once; a filter on its result would re-evaluate it.
    deduped = rows.select("row", "spans", explode(array(remaining)).alias("left"))
    retained = deduped.filter(col("spans").isNull() | col("left").rlike(WORD_PATTERN))
    return retained.select(
        col("row").withField("text", col("left")).alias("row")
    ).select("row.*")


def _to_utf8_bytes(text: Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def _with_spans(
    documents: DataFrame, min_bytes: int, segments_per_group: int
) -> DataFrame:
    """Return each input row as a ``row`` struct with its repeated ``spans`` (null if none)."""
    if min_bytes < 1 or segments_per_group < 2:
        raise ValueError("min_bytes must be at least 1, and group_segments at least 2")
    # Hash the text into the join key to distinguish rows with duplicate or null ids.
    key = [
        coalesce("doc_id", xxhash64("text")).alias("doc"),
        F.hash("text").alias("checksum"),
    ]
    texts = documents.select(*key, _to_utf8_bytes(col("text")).alias("bytes"))
    spans = _find_repeated_spans(
        _pieces(texts, min_bytes), min_bytes, segments_per_group
    )
    return documents.select(*key, struct("*").alias("row")).join(
        spans, _ROW_KEY, "left"
    )


def _pieces(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded size, with each window in exactly one."""
    last_window = octet_length("bytes") - min_bytes
    starts = when(last_window >= 0, sequence(lit(0), last_window, lit(_PIECE_WINDOWS)))
    piece = substring("bytes", col("start") + 1, _PIECE_WINDOWS + min_bytes - 1)
    return texts.withColumn("start", explode(starts)).select(
        *_PIECE_KEY, piece.alias("bytes")
    )


def _find_repeated_spans(
    pieces: DataFrame, min_bytes: int, segments_per_group: int
) -> DataFrame:
    match_dfs, slack = [], 2 * min_bytes // 3
    with IntermediateTables() as match_tables:
        while not match_dfs or not pieces.isEmpty():
            with IntermediateTables() as round_tables:
                anchors = round_tables.store(
                    _compute_anchors(pieces, min_bytes, min_bytes - slack)
                )
                periodic_runs = anchors.filter(col("match_end") > 0)
                match_dfs.append(
                    match_tables.store(
                        periodic_runs.withColumnRenamed("offset", "match_start")
                    )
                )
                shared_anchors = round_tables.store(
                    anchors.groupBy("anchor").count().filter(col("count") > 1)
                )
                candidates = round_tables.replace(
                    anchors,
                    _group_segments_by_piece(
                        anchors, shared_anchors, segments_per_group
                    ),
                )
                matches = match_tables.store(
                    _match_segments(_extract_segments(pieces, candidates), min_bytes)
                )
            match_dfs.append(matches.filter(col("match_end") > 0))
            pieces = matches.filter(col("bytes").isNotNull()).select(
                *_PIECE_KEY, "bytes"
            )
            slack //= _SLACK_DIVISOR
        return materialize(_merge_spans(union_all(match_dfs, fill=True)))


def _compute_anchors(pieces: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Return each segment's ``offset`` in its piece, ``size``, ``anchor`` and anchor offset ``lead``.

    Consecutive identical segments collapse into the first; ``match_end`` is the end of the last.
    """

    def select_anchors(chunk: pa.RecordBatch) -> dict:
        data, bounds = flatten_bytes(chunk["bytes"])
        hashes = _rolling_hashes(data, anchor_bytes)
        sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minima(sort_keys, min_bytes - anchor_bytes + 1)

        window_ends = bounds[1:] - min_bytes + 1
        edges = np.union1d(
            run_bounds(minimizers), np.concatenate([bounds[:-1], window_ends])
        )
        piece_idx = np.searchsorted(bounds, edges[:-1], "right") - 1
        in_piece = edges[:-1] < window_ends[piece_idx]
        start, end, piece_idx = (
            edges[:-1][in_piece],
            edges[1:][in_piece],
            piece_idx[in_piece],
        )
        anchor_pos = (minimizers[start] & _POSITION_MASK).astype(np.int64)
        anchor = hashes[anchor_pos].view(np.int64)
        size = end - start + min_bytes - 1

        run_starts = np.flatnonzero(
            ~_equals_previous(data, start, size, run_bounds(piece_idx, anchor, size))
        )
        last_in_run = np.append(run_starts[1:], len(start)) - 1
        offset = start - bounds[piece_idx]
        return {
            name: chunk[name].take(piece_idx[run_starts]) for name in _PIECE_KEY
        } | {
            "anchor": anchor[run_starts],
            "offset": offset[run_starts],
            "size": size[run_starts],
            "lead": (anchor_pos - start)[run_starts],
            "match_end": np.where(
                last_in_run > run_starts, (offset + size)[last_in_run], 0
            ),
        }

    schema = (
        f"{_PIECE_SCHEMA}, anchor bigint, offset int, size int, lead int, match_end int"
    )
    return map_chunks(pieces, "bytes", select_anchors, schema)


def _equals_previous(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, known_to_differ: np.ndarray
) -> np.ndarray:
    """Return a mask of the segments that are byte-identical to the previous segment."""
    is_equal = np.zeros(len(starts), bool)
    candidates = np.setdiff1d(
        np.arange(len(starts)), known_to_differ, assume_unique=True
    )
    for size in np.unique(sizes[candidates]):
        indices = candidates[sizes[candidates] == size]
        windows = sliding_window_view(data, size)
        is_equal[indices] = (
            windows[starts[indices]] == windows[starts[indices - 1]]
        ).all(axis=1)
    return is_equal


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every ``length``-byte substring by repeated doubling."""
    base = int(GOLDEN_RATIO_64)
    hashes, width = data * GOLDEN_RATIO_64, 1
    for bit in f"{length:b}"[1:]:
        hashes = hashes[:-width] * np.uint64(pow(base, width, 2**64)) + hashes[width:]
        width *= 2
        if bit == "1":
            hashes = (hashes[:-1] + data[width:]) * GOLDEN_RATIO_64
            width += 1
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _group_segments_by_piece(
    anchors: DataFrame, shared_anchors: DataFrame, segments_per_group: int
) -> DataFrame:
    """Collect each piece's segments that have a shared anchor, with that anchor's group count."""
    num_groups = ceil(col("count") / segments_per_group).alias("groups")
    segment = struct("anchor", "offset", "size", "lead", num_groups)
    candidates = join_group_aggregates(anchors, shared_anchors, ["anchor"], "count")
    return candidates.groupBy(*_PIECE_KEY).agg(collect_set(segment).alias("segments"))


def _extract_segments(pieces: DataFrame, candidates: DataFrame) -> DataFrame:
    exploded = pieces.join(candidates, _PIECE_KEY).select(
        *_PIECE_KEY, "bytes", inline("segments")
    )
    start = col("start") + col("offset")
    return exploded.select(
        *_ROW_KEY,
        start.alias("start"),
        "anchor",
        pmod(xxhash64(*_ROW_KEY, start, "groups"), col("groups")).alias("group"),
        (col("groups") > 1).alias("crowded"),
        "lead",
        substring("bytes", col("offset") + 1, col("size")).alias("bytes"),
    )


def _match_segments(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return each segment's repeated range, plus its ``bytes`` if it needs another search round."""

    def match_segments(chunk: pa.RecordBatch) -> dict:
        codes = chunk["bytes"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        distinct = chunk.take(first_indices)
        starts, ends = _find_repeated_ranges(distinct, min_bytes)
        starts = np.where(counts > 1, 0, starts)[codes]
        ends = np.where(counts > 1, byte_sizes(distinct["bytes"]), ends)[codes]

        needs_next_round = np.zeros(len(chunk), bool)
        needs_next_round[first_indices] = distinct["crowded"].to_numpy(
            zero_copy_only=False
        )
        rows = np.flatnonzero(needs_next_round | (ends > 0))
        return {name: chunk[name].take(rows) for name in _PIECE_KEY} | {
            "match_start": starts[rows],
            "match_end": ends[rows],
            "bytes": chunk["bytes"].take(pa.array(rows, mask=~needs_next_round[rows])),
        }

    schema = f"{_PIECE_SCHEMA}, match_start int, match_end int, bytes binary"
    return map_groups(segments, ["anchor", "group"], "bytes", match_segments, schema)


def _find_repeated_ranges(
    segments: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the windows each segment shares with another (0 if none).

    Every window of a segment contains its anchor, so their union is always one contiguous range.
    """
    data, bounds = flatten_bytes(segments["bytes"])
    groups = segments["anchor"].to_numpy()
    leads = segments["lead"].to_numpy()
    anchor_pos = bounds[:-1] + leads
    forward = sort_suffixes(data, anchor_pos, bounds[1:] - anchor_pos, groups)
    backward = sort_suffixes(data[::-1], len(data) - anchor_pos, leads, groups)

    forward_lcp = forward.longest_match()
    backward_lcp = backward.longest_match()
    starts, ends = np.zeros((2, len(segments)), np.int64)
    for lead in range(backward_lcp.max() + 1):
        candidates = np.flatnonzero(
            (backward_lcp >= lead) & (forward_lcp >= min_bytes - lead)
        )
        window_keys = backward.classes(lead) << 32 | forward.classes(min_bytes - lead)
        repeated = candidates[duplicate_mask(window_keys[candidates])]
        starts[repeated] = leads[repeated] - lead
        ends[repeated] = np.maximum(ends[repeated], starts[repeated] + min_bytes)
    return starts, ends


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent matches into a sorted array of spans."""
    start, end = (col("start") + col(name) for name in ("match_start", "match_end"))
    spans = matches.select(*_ROW_KEY, start.alias("first"), end.alias("end"))
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("first", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("first") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*_ROW_KEY, "run")
        .agg(F.min("first").alias("start"), F.max("end").alias("end"))
        .groupBy(*_ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(encoded: Column, whole_characters: bool) -> Column:
    """Return the bytes outside the row's ``spans``. Only texts with spans are sent to Python."""

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        starts, ends = (
            field.to_numpy().tolist() for field in spans.flatten().flatten()
        )
        counts = pc.list_value_length(spans).fill_null(0).to_numpy()
        results = []
        for text, (lo, hi) in zip(
            texts, pairwise([0, *np.cumsum(counts)]), strict=True
        ):
            if (raw := text.as_py()) is None:
                results.append(None)
                continue
            gaps = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(raw)], strict=True)
            parts = [raw[start:end] for start, end in gaps]
            if whole_characters:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            results.append(b"".join(parts))
        return pa.array(results, pa.binary())

    udf_input = when(col("spans").isNotNull(), encoded)
    return coalesce(arrow_udf(strip_spans, "binary")(udf_input, "spans"), encoded)
