"""Segmentation lattice for a batch of texts, with sampling without replacement.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k yields k samples
without replacement. The noise need not be drawn for every path: the maximum over a set of paths is
itself Gumbel-distributed around the set's log-mass, so it can be sampled top-down to guide an A* search
(Maddison, Tarlow and Minka, "A* sampling", 2014; Kool, van Hoof and Welling, "Stochastic beams and where
to find them", 2019).
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hearthroll.llm.arrays import flatten_bytes, lengths_to_offsets, run_bounds
from hearthroll.llm.vocabulary import Vocabulary, PretokenizedTexts

_WORD_END = _NO_EDGE = -1


class Sample(NamedTuple):
    entries: np.ndarray
    log_probability: float
    log_inclusion: float


class _Hypothesis(NamedTuple):
    """The set of paths that start with ``prefix`` and whose next edge is not in ``barred``."""

    perturbed: float
    prefix: np.ndarray
    barred: tuple[int, ...]


def _log_inclusion_probability(log_probability: float, threshold: float) -> float:
    """Return the log-probability that a path's perturbed score exceeds the threshold."""
    gap = log_probability - threshold
    return gap if gap < -30 else math.log(-math.expm1(-math.exp(min(gap, 30))))


class PieceTrie:
    """A trie of vocabulary entries, stored as a transition table for vectorized matching at many positions."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        prefixes = dict.fromkeys(
            piece[:end] for piece in vocabulary.spellings for end in range(len(piece))
        )
        states = {
            prefix: state
            for state, prefix in enumerate(
                {**prefixes, **dict.fromkeys(vocabulary.spellings)}
            )
        }
        # State 0 is the root. No transition leads back to it, so 0 also marks a missing transition.
        self._next = np.zeros((len(prefixes), 256), np.min_scalar_type(len(states)))
        for prefix in filter(None, states):
            self._next[states[prefix[:-1]], prefix[-1]] = states[prefix]
        self._entry = np.full(len(states), -1, np.int32)
        self._entry[[states[piece] for piece in vocabulary.spellings]] = np.arange(
            len(vocabulary.spellings)
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries matching at each start within ``max_lengths``, longest first, and per-start offsets."""
        by_length = []
        counts = np.zeros(len(starts), np.int64)
        is_known_char = np.zeros(len(starts), bool)
        rows = np.arange(len(starts))
        state = np.zeros(len(starts), np.int64)
        while len(rows):
            state = self._next.take(
                state << 8 | data[starts[rows] + len(by_length)]
            ).astype(np.int64)
            entry = self._entry[state]
            matched = np.flatnonzero(entry >= 0)
            by_length.append((rows[matched], entry[matched]))
            active = np.flatnonzero(
                (state > 0)
                & (state < len(self._next))
                & (max_lengths[rows] > len(by_length))
            )
            rows, state = rows[active], state[active]

        ranked = []
        for rows, entry in reversed(by_length):
            # Use byte fallback only for characters that have no piece of their own.
            is_valid = ~(self.vocabulary.is_fallback[entry] & is_known_char[rows])
            rows, entry = rows[is_valid], entry[is_valid]
            is_known_char[rows[self.vocabulary.is_character[entry]]] = True
            ranked.append((rows, counts[rows], entry))
            counts[rows] += 1
        offsets = lengths_to_offsets(counts)
        entries = np.empty(offsets[-1], np.int32)
        for rows, rank, entry in ranked:
            entries[offsets[rows] + rank] = entry
        return entries, offsets


class Lattice:
    """A lattice with one node per byte of each distinct word and one edge per vocabulary entry matching there.

    A text's lattice is the concatenation of its word lattices. Each edge stores its exact probability given
    its source node, marginalized over all continuations, which serves as the A* heuristic.
    """

    def __init__(self, trie: PieceTrie, words: PretokenizedTexts, alpha: float) -> None:
        data, offsets = flatten_bytes(words.distinct)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        # Number nodes by distance from the end of their word, which is the order of the backward pass.
        node_to_byte = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        remaining = remaining[node_to_byte]
        byte_to_node = np.full(len(data) + 1, _WORD_END, np.int32)
        byte_to_node[node_to_byte] = nodes = np.arange(len(data), dtype=np.int32)
        self._word_starts = words.offsets[:-1]
        self._word_nodes = byte_to_node[offsets[:-1]][words.codes]
        self._text_spans = list(pairwise(words.offsets[words.text_bounds].tolist()))

        self._entry, self._first_edge = trie.matches(data, node_to_byte, remaining)
        self._source = np.repeat(nodes, np.diff(self._first_edge))
        self._length = trie.vocabulary.lengths[self._entry]
        byte_to_node[offsets] = _WORD_END
        self._target = byte_to_node[node_to_byte[self._source] + self._length]
        self._weigh(
            (alpha * trie.vocabulary.scores)[self._entry], levels=run_bounds(remaining)
        )

    def _weigh(self, log_weights: np.ndarray, levels: np.ndarray) -> None:
        """Compute edge probabilities with a backward pass, batching nodes by distance from the end of their word."""
        first_edge = self._first_edge
        log_mass = np.zeros(len(first_edge))
        for low, high in pairwise(levels.tolist()):
            edges = slice(first_edge[low], first_edge[high])
            log_weights[edges] += log_mass[self._target[edges]]
            log_mass[low:high] = np.logaddexp.reduceat(
                log_weights[edges], first_edge[low:high] - first_edge[low]
            )
        self._log_chance = log_weights - log_mass[self._source]
        probs = np.exp(self._log_chance)
        with np.errstate(divide="ignore"):
            self._log_chance_of_others = np.log1p(-probs)
        cumulative_probs = np.cumsum(probs)
        self._cumulative = (
            cumulative_probs - (cumulative_probs - probs)[first_edge[:-1]][self._source]
        )
        self._cumulative[first_edge[1:] - 1] = np.inf

    def _dive(self, uniforms: np.ndarray) -> np.ndarray:
        """Sample a path through all words at once. Return the edge starting at each byte, or ``_NO_EDGE``."""
        sampled_edges = np.full(len(uniforms), _NO_EDGE, np.int32)
        position = self._word_starts
        node = self._word_nodes
        while len(position):
            edge = self._first_edge[node]
            draws = uniforms[position]
            to_advance = np.flatnonzero(draws >= self._cumulative[edge])
            while len(to_advance):
                edge[to_advance] += 1
                to_advance = to_advance[
                    draws[to_advance] >= self._cumulative[edge[to_advance]]
                ]
            sampled_edges[position] = edge
            node = self._target[edge]
            active = np.flatnonzero(node != _WORD_END)
            position = position[active] + self._length[edge[active]]
            node = node[active]
        return sampled_edges

    def _open_edges(self, node: int, excluded: tuple[int, ...] = ()) -> list[int]:
        return [
            edge
            for edge in range(self._first_edge[node], self._first_edge[node + 1])
            if edge not in excluded
        ]

    def _best_path(
        self, hypothesis: _Hypothesis, rollout: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the path attaining a hypothesis's score: sample to the end of its word, then follow ``rollout``."""
        edges, excluded = [], hypothesis.barred
        node = self._source[excluded[0]] if excluded else _WORD_END
        while node != _WORD_END:
            edges.append(
                max(
                    self._open_edges(node, excluded),
                    key=lambda edge: rng.gumbel(self._log_chance[edge]),
                )
            )
            node = self._target[edges[-1]]
        head = np.concatenate([hypothesis.prefix, np.array(edges, np.int64)])
        tail = rollout[self._length[head].sum() :]
        return np.concatenate([head, tail.compress(tail != _NO_EDGE)])

    def _branches(
        self,
        parent: _Hypothesis,
        path: np.ndarray,
        prefix_log_probs: np.ndarray,
        top_k: int,
        rng: np.random.Generator,
    ) -> list[_Hypothesis]:
        """Partition the parent's other paths by where they diverge from ``path`` and return the ``top_k`` groups."""
        depth = len(parent.prefix)
        log_mass = prefix_log_probs[depth:-1] + self._log_chance_of_others[path[depth:]]
        if parent.barred:
            other_edges = self._open_edges(
                self._source[path[depth]], (*parent.barred, path[depth])
            )
            log_mass[0] = prefix_log_probs[depth] + np.logaddexp.reduce(
                self._log_chance[other_edges]
            )
        perturbed = log_mass - np.log(rng.standard_exponential(len(log_mass)))
        top_steps = (
            np.argpartition(perturbed, -top_k)[-top_k:]
            if len(perturbed) > top_k
            else range(len(perturbed))
        )
        return [
            _Hypothesis(
                -np.logaddexp(
                    -parent.perturbed, -perturbed[step]
                ),  # Gumbel truncated at the parent's score
                path[: depth + step],
                (*(parent.barred if step == 0 else ()), int(path[depth + step])),
            )
            for step in top_steps
            if perturbed[step] > -np.inf
        ]

    def _search(
        self, rollouts: list[np.ndarray], rng: np.random.Generator
    ) -> list[Sample]:
        """Run A* on one text. The best child inherits its parent's score, so each pop yields a complete path."""
        frontier = [_Hypothesis(rng.gumbel(), np.empty(0, np.int64), ())]
        samples = []
        while frontier and len(samples) < len(rollouts):
            hypothesis = frontier.pop()
            path = self._best_path(hypothesis, rollouts[len(samples)], rng)
            prefix_log_probs = np.concatenate([[0.0], self._log_chance[path].cumsum()])
            frontier += self._branches(
                hypothesis, path, prefix_log_probs, len(rollouts) - len(samples), rng
            )
            frontier.sort(key=lambda candidate: candidate.perturbed)
            samples.append((self._entry[path], prefix_log_probs[-1]))
        threshold = frontier[-1].perturbed if frontier else -math.inf
        return [
            Sample(entries, score, _log_inclusion_probability(score, threshold))
            for entries, score in samples
        ]

    def sample(self, num_samples: int, seeds: list[int]) -> list[list[Sample]]:
        """Sample up to ``num_samples`` distinct paths per text. Results depend only on the text and its seed."""
        rngs = [np.random.default_rng(seed) for seed in seeds]
        rng_spans = list(zip(rngs, self._text_spans))
        rollouts = [
            self._dive(
                np.concatenate(
                    [rng.random(end - start) for rng, (start, end) in rng_spans]
                )
            )
            for _ in range(num_samples)
        ]
        return [
            self._search([rollout[start:end] for rollout in rollouts], rng)
            for rng, (start, end) in rng_spans
        ]
