"""URL filtering with a bit-parallel automaton that evaluates all glob rules at once.

Uses the Shift-And algorithm with self-loops (Navarro and Raffinot, "Flexible Pattern Matching in Strings").
"""

import re
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthroll.llm.arrays import flatten_bytes
from hearthroll.llm.tasks import WorkerSingleton, with_kernel_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_GLOB_TOKEN_PATTERN = re.compile(rb"\*+|.", re.DOTALL)
# Number of 64-bit state words updated at once, summed over all URLs in a batch.
_WORDS_PER_BATCH = 1 << 16


class GlobRule(NamedTuple):
    """A glob matched against the full canonical URL (the host followed by the path).

    ``?`` matches one character and ``*`` zero or more, both excluding slashes. ``**`` also matches slashes.
    """

    glob: str
    verdict: str
    name: str | None = None


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[GlobRule]:
    """Convert ``(verdict, host, path)`` tuples to glob rules matching a host and its subdomains under a path prefix.

    Rules are named by host and path and sorted longest name first, with block rules taking priority on ties.
    """
    by_priority = sorted(
        sites, key=lambda site: (-len(site[1] + site[2]), site[0] != BLOCK)
    )
    return [
        GlobRule(f"{subdomains}{host}{path}{suffix}", verdict, host + path)
        for verdict, host, path in by_priority
        for subdomains in ("", "*.")
        for suffix in (["**"] if path else ["", "/**"])
    ]


class GlobAutomaton:
    """An NFA of globs packed into 64-bit words, with one start bit per glob and one bit per byte it must consume."""

    def __init__(self, globs: Sequence[str]) -> None:
        all_bytes = np.arange(256)
        not_slash = all_bytes != ord("/")
        is_continuation = all_bytes >> 6 == 2
        num_words = (
            sum(len(glob.encode().replace(b"*", b"")) + 1 for glob in globs) // 64 + 1
        )
        self._enters, self._stays = np.zeros((2, 256, num_words), np.uint64)
        self._starts, self._finals = np.zeros((2, num_words), np.uint64)
        self._final_states = np.zeros(len(globs), np.int64)

        def locate_bit(state: int) -> tuple[int, np.uint64]:
            return state // 64, np.uint64(1 << state % 64)

        state = -1
        for index, glob in enumerate(globs):
            word, bit = locate_bit(state := state + 1)
            self._starts[word] |= bit
            for token in _GLOB_TOKEN_PATTERN.findall(glob.encode()):
                if token.startswith(b"*"):
                    self._stays[not_slash if token == b"*" else all_bytes, word] |= bit
                    continue
                word, bit = locate_bit(state := state + 1)
                if token == b"?":
                    self._enters[not_slash & ~is_continuation, word] |= bit
                    self._stays[is_continuation, word] |= bit
                else:
                    self._enters[token[0], word] |= bit
            self._finals[word] |= bit
            self._final_states[index] = state

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the active states after consuming each URL. URLs must be sorted by ascending length."""
        states = np.tile(self._starts, (len(starts), 1))
        for position, num_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            active = states[num_finished:]
            byte = data[starts[num_finished:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = shifted & self._enters[byte] | active & self._stays[byte]
        return states

    def first_match(self, urls: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each canonical URL, or the number of globs if none match."""
        data, offsets = flatten_bytes(urls)
        lengths = np.diff(offsets)
        match_indices = np.full(len(urls), len(self._final_states))
        by_length = np.argsort(lengths)
        batch_size = max(1, _WORDS_PER_BATCH // len(self._starts))
        for rows in (
            by_length[start : start + batch_size]
            for start in range(0, len(urls), batch_size)
        ):
            accepted = self._run(data, offsets[rows], lengths[rows]) & self._finals
            matched = np.flatnonzero(accepted.any(axis=1))
            word = (accepted[matched] != 0).argmax(axis=1)
            bits = accepted[matched, word]
            lowest_state = 64 * word + np.bitwise_count(~bits & (bits - 1))
            match_indices[rows[matched]] = np.searchsorted(
                self._final_states, lowest_state
            )
        return match_indices


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host after the first ``://``, with A-Z lowercased, and the path up to any query or fragment."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[GlobRule],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, and the first matching rule's name (``rule``), ``verdict`` and ``glob``.

    Each URL is scanned once without backtracking, regardless of length. No shuffle is required.

    If no rule matches, ``verdict`` is ``default``, and ``rule`` and ``glob`` are null. A URL that is null or
    lacks ``://`` has an empty host and path. The host includes any port or username. Returns one row per input
    row, so duplicates are preserved and empty input gives empty output. Other columns pass through, including
    nulls; existing columns with any of the five output names are overwritten.
    """
    outcomes = [(rule.name, rule.verdict, rule.glob) for rule in rules] + [
        (None, default, None)
    ]
    if unknown := {verdict for _, verdict, _ in outcomes} - {ALLOW, BLOCK}:
        raise ValueError(f"A verdict must be {ALLOW} or {BLOCK}, not {unknown.pop()}")

    def compile_rules() -> tuple[GlobAutomaton, list[pa.Array]]:
        columns = [pa.array(values, pa.string()) for values in zip(*outcomes)]
        return GlobAutomaton([rule.glob for rule in rules]), columns

    compiled = WorkerSingleton(pages.sparkSession, compile_rules)

    def match_rules(urls: pa.Array) -> list[pa.Array]:
        automaton, columns = compiled.get()
        rule_indices = automaton.first_match(urls)
        return [column.take(rule_indices) for column in columns]

    host, path = extract_host_and_path(F.col(url_col))
    parsed = pages.withColumns({"host": host, "path": path})
    return with_kernel_columns(
        parsed,
        [F.concat("host", "path")],
        match_rules,
        "rule string, verdict string, glob string",
    )
