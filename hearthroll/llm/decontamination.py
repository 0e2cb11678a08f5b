"""Benchmark contamination detection using a single Aho-Corasick automaton.

Texts are compared as word sequences. A-Z is lowercased, and a word is a run of ASCII letters, ASCII digits
and any non-ASCII characters, so matching ignores ASCII case, whitespace and punctuation.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthroll.llm.arrays import merge_spans, expand_ranges
from hearthroll.llm.documents import text_or_empty
from hearthroll.llm.tasks import WorkerSingleton, with_kernel_columns
from hearthroll.storage.workspace import stage

BenchmarkItem = tuple[str | None, str]

# Lowercases word bytes and maps all other bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Keep the alphabet small because the automaton does a linear search over each state's transitions.
_ALPHABET_SIZE = 127
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_OUTPUT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def _word_ids_to_symbols(word_ids: np.ndarray) -> str:
    """Map each word ID to one symbol. IDs may collide, but symbol 0 is reserved for ID 0."""
    return (
        np.where(word_ids, word_ids % _ALPHABET_SIZE + 1, 0)
        .astype(np.uint8)
        .tobytes()
        .decode("ascii")
    )


class PassageScanner:
    """Finds every occurrence of a *window*: ``window_words`` consecutive words of an item, or a whole shorter item.

    The automaton reads one symbol per word. Each item is indexed as non-overlapping *seeds* of half a window, so
    every window contains a complete seed and the automaton needs at most one state per benchmark word. Candidate
    windows around each seed match are then verified by exact comparison.
    """

    def __init__(self, items: Iterable[BenchmarkItem], window_words: int) -> None:
        self._window_words = window_words
        self._seed_words = (window_words + 1) // 2
        self._numbers: dict[bytes, int] = {}
        self._item_ids: list[str | None] = []
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        window_bytes = 4 * window_words
        packed = bytearray()
        window_counts = []
        for item_id, text in items:
            if words := text.encode().translate(_NORMALIZATION_TABLE).split():
                word_ids = np.array(
                    [
                        self._numbers.setdefault(word, len(self._numbers) + 1)
                        for word in words
                    ],
                    "u4",
                )
                self._add_seeds(_word_ids_to_symbols(word_ids))
                encoded = word_ids.tobytes().ljust(window_bytes, b"\0")
                starts = range(0, len(encoded) - window_bytes + 1, 4)
                packed += b"".join(
                    encoded[start : start + window_bytes] for start in starts
                )
                window_counts.append(len(starts))
                self._item_ids.append(item_id)
        self._automaton.make_automaton()
        self._windows = np.frombuffer(packed, f"S{window_bytes}")
        self._owners = np.repeat(
            np.arange(len(window_counts), dtype=np.int32), window_counts
        )[np.argsort(self._windows)]
        self._windows.sort()

    @property
    def states(self) -> int:
        """The number of states in the automaton."""
        return self._automaton.get_stats()["nodes_count"]

    def _add_seeds(self, symbols: str) -> None:
        length = len(symbols) if len(symbols) < self._window_words else self._seed_words
        for start in range(0, len(symbols) - length + 1, length):
            self._automaton.add_word(symbols[start : start + length])

    def _quotations(
        self, words: list[bytes]
    ) -> tuple[Sequence[int], Sequence[int], set[str]]:
        """Return the first and last word index of each window match, and the IDs of the matched items."""
        word_ids = np.fromiter(
            map(self._numbers.get, words, repeat(0)), "u4", len(words)
        )
        matches = (
            list(self._automaton.iter(_word_ids_to_symbols(word_ids)))
            if self._item_ids
            else []
        )
        if not matches:
            return [], [], set()

        # A match may be a short item, or the first complete seed of a window that starts shortly before it.
        last, length = np.array(matches).T
        first = last + 1 - length
        window_starts = np.unique(
            first[length == self._seed_words, None] - np.arange(self._seed_words)
        )
        window_starts = window_starts[
            (window_starts >= 0) & (window_starts + self._window_words <= len(words))
        ]
        # Out-of-vocabulary words have ID 0, which also pads short items, so a full window must not end with one.
        window_starts = window_starts[
            word_ids[window_starts + self._window_words - 1] != 0
        ]
        first, length = np.append(first, window_starts), np.append(
            length, np.full(len(window_starts), self._window_words)
        )
        offsets = range(self._window_words)
        rows = np.column_stack(
            [
                word_ids.take(first + offset, mode="clip") * (offset < length)
                for offset in offsets
            ]
        )
        candidates = rows.view(self._windows.dtype).ravel()
        low, high = (
            np.searchsorted(self._windows, candidates, side)
            for side in ("left", "right")
        )
        verified = np.flatnonzero(low < high)
        windows, unique_indices = np.unique(low[verified], return_index=True)
        item_indices = np.unique(
            self._owners[
                expand_ranges(windows, high[verified[unique_indices]] - windows)
            ]
        )
        return (
            first[verified],
            (first + length - 1)[verified],
            {self._item_ids[i] for i in item_indices} - {None},
        )

    def scan(
        self, text: bytes, item_ids: list[str], spans: list[tuple[int, int]]
    ) -> tuple:
        """Return the word count, matched word count, item IDs and spans, merged with the previous matches."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        first, last, matched_ids = self._quotations(words)
        if not len(first) and not spans:
            return len(words), 0, [], []

        # Drop UTF-8 continuation bytes so that indices are character offsets into the original text.
        byte_values = np.frombuffer(normalized, np.uint8)
        in_word = byte_values[byte_values >> 6 != 2] != ord(" ")
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        spans = merge_spans([*spans, *zip(starts[first].tolist(), ends[last].tolist())])
        matched_word_count = np.diff(np.searchsorted(starts, spans)).sum()
        return (
            len(words),
            matched_word_count,
            sorted(matched_ids.union(item_ids)),
            spans,
        )


def _batch_items(items: DataFrame, max_bytes: int) -> Iterator[list[BenchmarkItem]]:
    """Collect the items in hash-partitioned batches of up to roughly ``max_bytes``; usually one is enough."""
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_batches = max(1, math.ceil(total_bytes / max_bytes))
    for batch_id in range(num_batches):
        yield [
            tuple(item)
            for item in items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_batches) == batch_id
            ).collect()
        ]


def _scan_documents(
    docs: DataFrame,
    items: list[BenchmarkItem],
    window_words: int,
    prior_matches: Sequence[Column],
) -> DataFrame:
    scanner = WorkerSingleton(
        docs.sparkSession, lambda: PassageScanner(items, window_words)
    )

    def scan_batch(texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> tuple:
        span_tuples = (
            [(span["start"], span["end"]) for span in row] for row in spans.to_pylist()
        )
        return tuple(
            zip(
                *map(
                    scanner.get().scan,
                    texts.to_pylist(),
                    item_ids.to_pylist(),
                    span_tuples,
                )
            )
        )

    return with_kernel_columns(
        docs,
        [text_or_empty().cast("binary"), *prior_matches],
        scan_batch,
        _OUTPUT_SCHEMA,
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_columns: Sequence[str] = ("text",),
    max_batch_bytes: int = 8 << 20,
) -> DataFrame:
    """Find where each ``text`` matches ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has an ``item_id`` and the ``text_columns``, such as a question and its answer. A shorter
    item text counts as one window. Adds ``n_words``; ``n_hit``, the number of words covered by a matching
    window; ``item_ids``, the matched item IDs as sorted strings; and ``spans``, the matches as half-open
    character ranges in the original text, merged where they overlap.

    Each text is scanned once, in full, without a shuffle. The scanner uses about 15 bytes of worker
    memory per benchmark byte, so a benchmark larger than ``max_batch_bytes`` is split into batches. This
    costs one pass over the documents per batch and does not change the result.

    Returns one row per input row, so duplicates are preserved and empty input gives empty output. A null text in
    either table has no words. An empty benchmark matches nothing, and duplicate items count once. An item with a
    null ID still matches but is omitted from ``item_ids``. Existing columns named like the four output columns are
    overwritten; all other columns of ``docs`` pass through unchanged, including nulls.
    """
    texts = F.explode(F.array(*(F.col(name).cast("string") for name in text_columns)))
    items = (
        benchmark.select(F.col("item_id").cast("string"), texts)
        .toDF("item_id", "text")
        .dropna(subset="text")
    )
    batches = _batch_items(items.distinct(), max_batch_bytes)
    empty_matches = [F.array().cast("array<string>"), F.array().cast(_SPANS_TYPE)]
    result = _scan_documents(docs, next(batches), window_words, empty_matches)
    for batch in batches:
        result = _scan_documents(
            stage(result), batch, window_words, [F.col("item_ids"), F.col("spans")]
        )
    return result
