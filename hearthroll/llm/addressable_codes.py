"""Directly addressable codes: variable-length integers that can be read at any position.

Each value is split into chunks, lowest bits first. Level k holds the k-th chunk of every value that has
one, and a bitmap of those that go on. The rank of a set bit is the value's position in the next level
(Brisaboa, Ladra and Navarro, "DACs: bringing direct access to variable-length codes", 2013).

Layout, little-endian, every section a whole number of 64-bit words::

    "DAC1", number of levels (u32)
    per level:  chunk width in bits (u64), number of chunks (u64)
    per level:  the packed chunks; then, except on the last level, the bitmap and its rank directory,
                which has the number of set bits before every 512th position (u64)
"""

import math
import struct
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from hearthroll.llm.arrays import lengths_to_offsets

_MAGIC = b"DAC1"
_HEADER, _LEVEL_HEADER = "<4sI", "<QQ"
_RANK_STEP = 512


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    best_by_start_bit = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        best_by_start_bit[low] = min(
            (
                count * (high - low + (high < max_bits) * (1 + 64 / _RANK_STEP)) + size,
                [high - low, *widths],
            )
            for high, (size, widths) in best_by_start_bit.items()
        )
    return best_by_start_bit[0][1]


def _count_words_for_bits(num_bits: int) -> int:
    return math.ceil(num_bits / 64)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the chunks. Every 64 chunks fill exactly ``width`` words, so each column has a fixed shift."""
    columns = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T.copy()
    words = np.zeros((width, columns.shape[1]), "<u8")
    for index, column in enumerate(columns):
        word_index, shift = divmod(index * width, 64)
        words[word_index] |= column.astype(np.uint64) << shift
        if shift + width > 64:
            words[word_index + 1] |= column >> (64 - shift)
    return words.T.ravel()[: _count_words_for_bits(len(chunks) * width)]


def _bitmap_sections(continuation_mask: np.ndarray) -> Iterator[np.ndarray]:
    bitmap = np.packbits(
        np.pad(continuation_mask, (0, -len(continuation_mask) % 64)), bitorder="little"
    ).view("<u8")
    yield bitmap
    yield lengths_to_offsets(np.bitwise_count(bitmap))[:: _RANK_STEP // 64][
        : len(continuation_mask) // _RANK_STEP + 1
    ].astype("<u8")


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Unsigned 32-bit values as directly addressable codes, by default with the best chunk widths."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold {values.max()}")
    headers = [struct.pack(_HEADER, _MAGIC, len(widths))]
    sections = []
    for level, width in enumerate(widths, start=1):
        headers.append(struct.pack(_LEVEL_HEADER, width, len(values)))
        sections.append(_pack_chunks(values & (1 << width) - 1, width))
        if level < len(widths):
            continuation_mask = values >= 1 << width
            sections.extend(_bitmap_sections(continuation_mask))
            values = values.compress(continuation_mask) >> width
    return b"".join([*headers, *(section.tobytes() for section in sections)])


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodeReader:
    """Random-access DAC reader backed by ``read(offset, size)``. Fetches only the bytes needed for a range."""

    def __init__(self, read: Callable[[int, int], bytes]) -> None:
        self._read, self._levels = read, []
        header_size = struct.calcsize(_HEADER)
        level_header_size = struct.calcsize(_LEVEL_HEADER)
        magic, level_count = struct.unpack(_HEADER, self._bytes(0, header_size))
        if magic != _MAGIC:
            raise ValueError("These are not directly addressable codes")
        offset = header_size + level_count * level_header_size
        for width, count in struct.iter_unpack(
            _LEVEL_HEADER, self._bytes(header_size, offset)
        ):
            bitmap_offset = offset + 8 * _count_words_for_bits(count * width)
            ranks_offset = bitmap_offset + 8 * _count_words_for_bits(count)
            self._levels.append(
                _Level(width, count, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + 8 * (count // _RANK_STEP + 1)

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        return int(self.between(position, position + 1)[0])

    def between(self, start: int, end: int) -> np.ndarray:
        """Decode the values in ``[start, end)`` using one rank query per level."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"{start} to {end} is not within {len(self)} values")
        return self._values(0, start, end)

    def _bytes(self, start: int, end: int) -> bytes:
        data = self._read(start, end - start)
        if len(data) < end - start:
            raise ValueError("The codes are cut off")
        return data

    def _values(self, depth: int, start: int, end: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._chunks(level, start, end)
        if depth + 1 < len(self._levels):
            block_index, bit_offset = divmod(start, _RANK_STEP)
            bitmap = self._bytes(
                level.bitmap_at + block_index * _RANK_STEP // 8,
                level.bitmap_at + math.ceil(end / 8),
            )
            bits = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), bitorder="little"
            ).view(bool)
            if len(
                continuation_indices := np.flatnonzero(
                    bits[bit_offset : bit_offset + end - start]
                )
            ):
                entry_offset = level.ranks_at + 8 * block_index
                rank = int.from_bytes(
                    self._bytes(entry_offset, entry_offset + 8), "little"
                ) + int(bits[:bit_offset].sum())
                values[continuation_indices] |= (
                    self._values(depth + 1, rank, rank + len(continuation_indices))
                    << level.width
                )
        return values

    def _chunks(self, level: _Level, start: int, end: int) -> np.ndarray:
        first_byte, first_bit = divmod(start * level.width, 8)
        data = self._bytes(
            level.chunks_at + first_byte,
            level.chunks_at + math.ceil(end * level.width / 8),
        ) + bytes(8)
        chunks = np.empty(end - start, "<u4")
        # Every eighth chunk starts at the same bit offset within a byte.
        for index in range(min(8, len(chunks))):
            byte_offset, shift = divmod(first_bit + index * level.width, 8)
            words = np.ndarray(
                len(chunks[index::8]), "<u8", data, byte_offset, strides=(level.width,)
            )
            chunks[index::8] = words >> shift & (1 << level.width) - 1
        return chunks
