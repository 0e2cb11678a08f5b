"""Exact substring deduplication using a partitioned suffix array.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimum q-gram hash (its minimizer), so
equal windows have equal anchors and each anchor's suffixes can be sorted independently. Adjacent
windows usually share an anchor and are shuffled together as one *segment* of text:

1. Count anchors only. A window whose anchor occurs once in the corpus cannot be a duplicate.
2. Group the remaining windows into segments and deduplicate those, keeping the first occurrence.
3. Split skewed anchors, such as one in a common footer, by re-anchoring on longer q-grams.
4. Sort the suffixes of each anchor's segments by bucket-pointer refinement. Equal windows become
   adjacent, and the earliest in each run is the first occurrence.
5. Remove every window from step 2 that is not a first occurrence.

Hashes are only used to group windows. Equality is checked by comparing bytes.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthroll.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    merge_spans,
    mix64,
    lengths_to_offsets,
    run_bounds,
    expand_ranges,
)
from hearthroll.llm.documents import (
    KEY_TYPE,
    annotate_with_matches,
    document_key,
    text_or_empty,
)
from hearthroll.llm.suffix_sort import sort_suffixes
from hearthroll.llm.tasks import map_groups, map_rows
from hearthroll.storage.workspace import keeps_only_result, stage

_WINDOWS_PER_CHUNK = 1 << 16
# Small enough for the intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 17
_RANGE_SCHEMA = f"doc {KEY_TYPE}, start int, end int"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    row: np.ndarray
    offset: np.ndarray  # Offset of the run's first window within its row
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: (
        np.ndarray
    )  # Count of the anchor's q-gram; greater than one only in periodic text


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _windows(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of every window that fits within a single row."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), expand_ranges(bounds[:-1], counts)


def _find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, length: int, gram: int
) -> _AnchorRuns:
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64))
    multiplier = byte_hashes[0] | np.uint64(1)
    hashes = _rolling_reduce(
        byte_hashes[data],
        gram,
        lambda left, right: (left ^ left >> 29) * multiplier + right,
    )
    # Pack the position into the low 32 bits so the rolling minimum also gives the argmin.
    minimizers = _rolling_reduce(
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64),
        length - gram + 1,
        np.minimum,
    )
    row, position = _windows(bounds, length)
    anchor_pos = minimizers[position].astype(np.uint32)
    pos_bounds = run_bounds(anchor_pos)
    anchor = hashes[anchor_pos[pos_bounds[:-1]]].view(np.int64)
    # Do not merge whole-window anchors, so that each has exactly one distinct segment.
    merged = (
        run_bounds(anchor, row[pos_bounds[:-1]])
        if gram < length
        else np.arange(len(pos_bounds))
    )
    first = pos_bounds[merged[:-1]]
    offset = position[first] - bounds[row[first]]
    return _AnchorRuns(
        row[first],
        offset,
        np.diff(pos_bounds[merged]),
        anchor[merged[:-1]],
        np.diff(merged),
    )


def _list_anchors(
    docs: pa.Array, starts: pa.Array, contents: pa.Array, length: int, gram: int
) -> tuple:
    runs = _find_anchor_runs(*flatten_bytes(contents), length, gram)
    start = starts.to_numpy()[runs.row] + runs.offset
    return (
        docs.take(runs.row),
        start,
        start + runs.windows,
        runs.anchor,
        runs.occurrences,
    )


def _split_segments(
    docs: pa.Array, starts: pa.Array, contents: pa.Array, length: int, gram: int
) -> tuple:
    data, bounds = flatten_bytes(contents)
    runs = _find_anchor_runs(data, bounds, length, gram)
    sizes = runs.windows + length - 1
    segments = unflatten_bytes(
        data[expand_ranges(bounds[runs.row] + runs.offset, sizes)],
        lengths_to_offsets(sizes),
    )
    return (
        docs.take(runs.row),
        starts.to_numpy()[runs.row] + runs.offset,
        segments,
        runs.anchor,
    )


def _find_first_occurrences(
    docs: pa.Array,
    starts: pa.Array,
    contents: pa.Array,
    _anchors: pa.Array,
    length: int,
) -> tuple:
    """Return the ranges of first-occurrence windows. Equal windows must all be passed in the same call."""
    data, bounds = flatten_bytes(contents)
    row, position = _windows(bounds, length)
    start = starts.to_numpy()[row] + position - bounds[row]
    doc_keys = np.stack([field.to_numpy() for field in docs.flatten()], axis=1)
    location = (
        np.unique(doc_keys, axis=0, return_inverse=True)[1].ravel()[row] << 32 | start
    )

    window_index = np.full(len(data), -1)
    window_index[position] = np.arange(len(position))
    order = window_index[sort_suffixes(data, length)]
    order = order[order >= 0]
    window_bytes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    group_offsets = run_bounds(window_bytes[position[order]])
    min_location = np.repeat(
        np.minimum.reduceat(location[order], group_offsets[:-1]), np.diff(group_offsets)
    )

    first_occurrences = np.sort(order[location[order] == min_location])
    ranges = run_bounds(
        first_occurrences - np.arange(len(first_occurrences)), row[first_occurrences]
    )
    first = first_occurrences[ranges[:-1]]
    return docs.take(row[first]), start[first], start[first] + np.diff(ranges)


def _split_into_chunks(ranges: DataFrame, length: int) -> DataFrame:
    """Split the ``content`` covered by each window range into overlapping chunks of bounded size."""
    starts = F.explode(F.sequence("start", F.col("end") - 1, F.lit(_WINDOWS_PER_CHUNK)))
    size = (
        F.least(F.col("end") - F.col("start"), F.lit(_WINDOWS_PER_CHUNK)) + length - 1
    )
    return ranges.select("doc", "content", "end", starts.alias("start")).select(
        "doc",
        "start",
        F.substring("content", F.col("start") + 1, size).alias("content"),
    )


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Collect sorted ``starts`` and ``ends`` per ``doc``, dropping offsets that appear in both."""
    starts = F.collect_set("start")
    ends = F.collect_set("end")
    return ranges.groupBy("doc").agg(
        F.sort_array(F.array_except(starts, ends)).alias("starts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
    )


def _explode_ranges(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        "doc", *columns, F.inline(F.arrays_zip("starts", "ends")).alias("start", "end")
    )


@keeps_only_result
def _find_candidate_ranges(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return each document's ranges of windows whose anchor occurs more than once."""
    full_ranges = texts.withColumns(
        {"start": F.lit(0), "end": F.length("content") - length + 1}
    )
    list_anchors = partial(_list_anchors, length=length, gram=gram)
    schema = f"{_RANGE_SCHEMA}, anchor bigint, occurrences int"
    runs = stage(
        map_rows(
            _split_into_chunks(full_ranges, length), list_anchors, schema, _SLICE_BYTES
        )
    )
    # Stage the aggregate so AQE can split join partitions skewed by a hot anchor.
    repeated_anchors = stage(
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    return _merge_adjacent_ranges(runs.join(repeated_anchors, "anchor", "left_semi"))


def _build_bounded_segments(
    chunks: DataFrame, length: int, gram_sizes: list[int], anchor_bytes: int
) -> DataFrame:
    """Return the first occurrence of each distinct segment, with at most ``anchor_bytes`` of text per anchor."""
    split_segments = partial(_split_segments, length=length, gram=gram_sizes[0])
    segments = stage(
        map_rows(
            chunks,
            split_segments,
            f"doc {KEY_TYPE}, start int, content binary, anchor bigint",
            _SLICE_BYTES,
        )
        .groupBy("anchor", "content")
        .agg(F.min(F.struct("doc", "start")).alias("place"))
        .select("place.doc", "place.start", "content", "anchor")
    )
    if len(gram_sizes) == 1:
        return segments
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(F.length("content")).alias("size")
    )
    skewed_anchors = stage(anchor_sizes.filter(F.col("size") > anchor_bytes))
    if skewed_anchors.isEmpty():
        return segments
    to_split = segments.join(skewed_anchors, "anchor", "left_semi").select(
        "doc", "start", "content"
    )
    within_limit = segments.join(skewed_anchors, "anchor", "left_anti")
    return _build_bounded_segments(
        to_split, length, gram_sizes[1:], anchor_bytes
    ).unionByName(within_limit)


@keeps_only_result
def repeated_windows(docs: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of duplicate window ranges per ``doc``, excluding first occurrences."""
    gram_sizes = sorted({max(1, length // 3), max(1, 4 * length // 5), length})
    texts = docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("content")
    )
    texts = texts.filter(F.length("content") >= length)
    candidates = _find_candidate_ranges(texts, length, gram_sizes[0])
    chunks = _split_into_chunks(
        _explode_ranges(texts.join(candidates.hint("shuffle_hash"), "doc"), "content"),
        length,
    )
    segments = _build_bounded_segments(chunks, length, gram_sizes, anchor_bytes)
    first_occurrences = map_groups(
        segments,
        "anchor",
        partial(_find_first_occurrences, length=length),
        _RANGE_SCHEMA,
        _SLICE_BYTES,
    )
    # First occurrences lie within candidate ranges, so swapping start and end subtracts them in the merge.
    exclusions = first_occurrences.select(
        "doc", F.col("end").alias("start"), F.col("start").alias("end")
    )
    return _merge_adjacent_ranges(
        _explode_ranges(candidates).unionByName(exclusions)
    ).filter(F.size("starts") > 0)


def _remove_windows(
    texts: pa.Array, starts: pa.Array, ends: pa.Array, length: int
) -> tuple:
    contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    removed_spans = []
    for row, (row_starts, row_ends) in enumerate(
        zip(starts.to_pylist(), ends.to_pylist())
    ):
        spans = merge_spans(
            (start, end + length - 1)
            for start, end in zip(row_starts or (), row_ends or ())
        )
        bounds = [0, *(offset for span in spans for offset in span), None]
        contents[row] = b"".join(
            contents[row][start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        removed_spans.append(spans)
    return contents, removed_spans


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, anchor_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that has an earlier occurrence.

    An earlier occurrence is in a preceding document or at a lower offset in the same one. Occurrences may overlap
    but never span documents. Adds ``kept``, the remaining UTF-8 bytes (binary, because a removal may
    split a character), and ``removed``, the maximal runs of removed bytes as half-open ranges.
    ``anchor_bytes`` limits how much text must be sorted together and does not affect the result.

    Returns one row per input row, so empty input gives empty output. Null text is treated as empty, and long text is
    searched in full using overlapping chunks. Duplicate rows count as one document and get the same result. Null ids
    sort last, and different texts with the same id are ordered by hash. Other columns pass through, including
    nulls; existing ``kept`` and ``removed`` columns are overwritten.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    windows = repeated_windows(docs, length, anchor_bytes)
    schema = "kept binary, removed array<struct<start: bigint, end: bigint>>"
    return annotate_with_matches(
        docs, windows, partial(_remove_windows, length=length), schema
    )
