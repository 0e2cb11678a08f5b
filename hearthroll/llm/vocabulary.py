"""A SentencePiece vocabulary interpreted as a unigram model."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from hearthroll.llm.arrays import unflatten_bytes, flatten_bytes, lengths_to_offsets

# SentencePiece's whitespace marker, the surface form of the unknown piece, and the penalty subtracted
# from the minimum piece score to score an unknown piece.
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0

# Rank-derived scores are quantized to this step so that their sums are exact even in single precision.
_SCORE_GRID = 1 / 32


def to_unigram_scores(raw_scores: np.ndarray) -> np.ndarray:
    """Convert a model's piece scores, ordered by token id, to unigram log-probabilities.

    Unigram scores are returned unchanged. A BPE model stores integer merge ranks instead, so its
    pieces are assigned probabilities by Zipf's law in id order.
    """
    if (raw_scores != np.round(raw_scores)).any():
        return raw_scores
    weights = 1 / np.arange(1, len(raw_scores) + 1)
    return np.round(np.log(weights / weights.sum()) / _SCORE_GRID) * _SCORE_GRID


class PretokenizedTexts(NamedTuple):
    """Texts split into words at boundaries that no piece can span."""

    distinct: pa.Array
    codes: np.ndarray  # index of each word in ``distinct``
    offsets: (
        np.ndarray
    )  # start byte offset of each word, followed by the end offset of the last
    text_bounds: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count


class Vocabulary:
    """Matchable entries, sorted longest first: all pieces plus single-byte fallbacks for unknown characters.

    An unknown character's score is assigned to its first byte. Its bytes map to the model's byte ids or,
    if the model has none, to the unknown id. Consecutive unknown ids are collapsed into one.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        surfaces, piece_ids, byte_ids = [], [], {}
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                surfaces.append(bytes([int(piece.strip("<>"), 16)]))
                byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_unknown(token_id):
                surfaces.append(UNKNOWN_SURFACE.encode())
            elif processor.is_control(token_id) or processor.is_unused(token_id):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                piece_ids.append(token_id)
        self.unknown_id = processor.unk_id()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._added_prefix = self._normalize("a").removesuffix(b"a")

        scores = to_unigram_scores(
            np.array([processor.get_score(token_id) for token_id in piece_ids])
        )
        entries = {
            surfaces[token_id]: (token_id, score, False)
            for token_id, score in zip(piece_ids, scores)
        }
        for byte in range(256):
            score = 0.0 if 0x80 <= byte < 0xC0 else scores.min() - UNKNOWN_PENALTY
            entries.setdefault(
                bytes([byte]), (byte_ids.get(byte, self.unknown_id), score, True)
            )
        self.spellings = spellings = sorted(entries, key=len, reverse=True)
        ids, self.scores, self.is_fallback = map(
            np.array, zip(*map(entries.get, spellings))
        )
        self.ids = ids.astype(np.int32)
        self.lengths = np.array([len(spelling) for spelling in spellings], np.int32)
        self.is_character = ~self.is_fallback & [
            len(spelling.decode(errors="replace")) == 1 for spelling in spellings
        ]

        # Adjacent bytes stay in one word if the pair can occur in a piece, a character or a run of unknown characters.
        self._joins = np.zeros((256, 256), bool)
        self._joins[
            tuple(zip(*{pair for spelling in spellings for pair in pairwise(spelling)}))
        ] = True
        self._joins[:, 0x80:0xC0] = True
        unknown_bytes = [
            byte for byte in range(256) if entries[bytes([byte])][0] == self.unknown_id
        ]
        self._joins[np.ix_(unknown_bytes, unknown_bytes)] = True

    def _normalize(self, text: str) -> bytes:
        return self._processor.normalize(text).replace(SPACE_MARK, " ").encode()

    def words(self, texts: pa.Array) -> PretokenizedTexts:
        """Apply the model's normalization and split texts at the boundaries shared by all segmentations."""
        data, bounds = flatten_bytes(
            pa.array(map(self._normalize, texts.to_pylist()), pa.large_binary())
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = ~self._joins.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[bounds] = True
        offsets = np.flatnonzero(is_start)
        words = unflatten_bytes(data, offsets).dictionary_encode()
        return PretokenizedTexts(
            words.dictionary,
            words.indices.to_numpy(),
            offsets,
            np.searchsorted(offsets, bounds),
        )

    def ids_of(self, entries: np.ndarray) -> np.ndarray:
        """Return the token ids of one segmentation, collapsing consecutive unknown ids."""
        ids = self.ids[entries]
        is_unknown = ids == self.unknown_id
        return (
            np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))
            if is_unknown.any()
            else ids
        )

    def decode(self, sequences: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids to text. Null and out-of-range ids decode as the unknown piece."""
        ids = sequences.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        texts = unflatten_bytes(
            data,
            offsets[
                lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return [
            (
                text.removeprefix(self._added_prefix).decode(errors="replace")
                if is_valid
                else None
            )
            for text, is_valid in zip(
                texts.to_pylist(), sequences.is_valid().to_pylist()
            )
        ]
