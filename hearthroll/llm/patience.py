"""Patience diff: align two sequences on the items that occur once in each.

Both sequences are indexed in advance, so alignment time scales only with the shorter one.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable

Pair = tuple[int, int]


class IndexedSequence:
    """A sequence of ``items``, with ``places`` mapping each item to its sorted positions."""

    def __init__(self, items: Iterable[Hashable]) -> None:
        self.items = list(items)
        self.places: dict[Hashable, list[int]] = defaultdict(list)
        for position, item in enumerate(self.items):
            self.places[item].append(position)

    def occurrences(self, item: Hashable, start: int, end: int) -> range:
        """Return the indices into ``places[item]`` of the positions in ``[start, end)``."""
        positions = self.places[item]
        return range(bisect_left(positions, start), bisect_left(positions, end))


def _find_anchors(
    left: IndexedSequence,
    right: IndexedSequence,
    i: int,
    j: int,
    left_end: int,
    right_end: int,
) -> list[Pair]:
    """Pair the positions of items that occur once on each side of a gap. If there are none, pair n-th occurrences."""
    shorter = (
        left.items[i:left_end]
        if left_end - i < right_end - j
        else right.items[j:right_end]
    )
    shared = [
        (
            item,
            left.occurrences(item, i, left_end),
            right.occurrences(item, j, right_end),
        )
        for item in set(shorter)
        if item in left.places and item in right.places
    ]
    unique = [
        (item, left_range, right_range)
        for item, left_range, right_range in shared
        if len(left_range) == len(right_range) == 1
    ]
    return sorted(
        (left.places[item][left_idx], right.places[item][right_idx])
        for item, left_range, right_range in unique or shared
        for left_idx, right_idx in zip(left_range, right_range)
    )


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest subsequence increasing on both sides by patience sorting. Input must be sorted by left position."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for index, (_, position) in enumerate(pairs):
        pile = bisect_left(pile_tops, position, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def align(left: IndexedSequence, right: IndexedSequence) -> list[Pair]:
    """Return the pairs of matched positions, in ascending order on both sides."""
    matched: list[Pair] = []
    gaps = [(0, 0, len(left.items), len(right.items))]
    while gaps:
        i, j, left_end, right_end = gaps.pop()
        while i < left_end and j < right_end and left.items[i] == right.items[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left.items[left_end - 1] == right.items[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matched.append((left_end, right_end))
        if anchors := _longest_increasing_subsequence(
            _find_anchors(left, right, i, j, left_end, right_end)
        ):
            matched += anchors
            for next_i, next_j in [*anchors, (left_end, right_end)]:
                if i < next_i and j < next_j:
                    gaps.append((i, j, next_i, next_j))
                i, j = next_i + 1, next_j + 1
    return sorted(matched)


def find_common_blocks(left: IndexedSequence, right: IndexedSequence) -> list[Pair]:
    """Return the half-open ranges of ``right`` that align with consecutive items of ``left``."""
    blocks: list[Pair] = []
    previous = None
    for i, j in align(left, right):
        start = blocks.pop()[0] if previous == (i - 1, j - 1) else j
        blocks.append((start, j + 1))
        previous = (i, j)
    return blocks
