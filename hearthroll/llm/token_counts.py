"""Token counting with a count-only Viterbi pass that stores no backpointers and materializes no pieces."""

import math
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthroll.llm.arrays import to_python_list, lengths_to_offsets
from hearthroll.llm.documents import text_or_empty
from hearthroll.llm.tasks import WorkerSingleton, WordCache, with_kernel_columns
from hearthroll.llm.vocabulary import Vocabulary


class TokenCounter:
    """Counts the pieces in each text's most likely segmentation."""

    def __init__(self, model: bytes) -> None:
        self._vocabulary = vocabulary = Vocabulary(model)
        is_unknown = vocabulary.ids == vocabulary.unknown_id
        entries = zip(
            vocabulary.spellings, vocabulary.scores.tolist(), is_unknown.tolist()
        )
        self._automaton = ahocorasick.Automaton()
        # A state's transitions are tried in insertion order, so add the most likely pieces first.
        for piece, score, unknown in sorted(
            entries, key=lambda entry: (len(entry[0]) == 1, -entry[1])
        ):
            self._automaton.add_word(
                piece.decode("latin-1"), (len(piece), score, unknown)
            )
        self._automaton.make_automaton()
        self._memo = WordCache(
            lambda words: pa.array(
                map(self._count_word, to_python_list(words)), pa.int32()
            )
        )

    def _count_word(self, word: bytes) -> int:
        # For each end position: (best score, token count, whether the last piece is unknown).
        # The empty prefix is stored last, so it can be looked up at index -1.
        best = [(-math.inf, 0, False)] * len(word) + [(0.0, 0, False)]
        for end, (length, piece_score, is_unknown) in self._automaton.iter(
            word.decode("latin-1")
        ):
            score, count, was_unknown = best[end - length]
            if score + piece_score > best[end][0]:
                best[end] = (
                    score + piece_score,
                    count if is_unknown and was_unknown else count + 1,
                    is_unknown,
                )
        return best[-2][1]

    def count(self, texts: pa.Array) -> np.ndarray:
        words = self._vocabulary.words(texts)
        counts = self._memo(words.distinct).to_numpy()
        return np.diff(lengths_to_offsets(counts[words.codes])[words.text_bounds])


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens a SentencePiece unigram model produces for each ``text``.

    An Aho-Corasick automaton finds vocabulary matches, and dynamic programming tracks the best
    score and its piece count. Ties are broken as in SentencePiece: only a strictly better score
    replaces an earlier one, which favours the longest final piece. Pieces never span words, so each distinct
    word is processed once. Scores are summed per word in double precision. No shuffle is required.

    A BPE model's vocabulary is scored with ``to_unigram_scores``, so the counts reflect the resulting
    unigram model rather than the BPE merges.

    Returns one row per input row, so duplicates are preserved and empty input gives empty output. Null or empty
    text has 0 tokens, and long text is never truncated. Other columns pass through, including nulls; an existing
    ``n_tokens`` column is overwritten.
    """
    model = Path(model_path).read_bytes()
    counter = WorkerSingleton(docs.sparkSession, lambda: TokenCounter(model))
    return with_kernel_columns(
        docs,
        [text_or_empty()],
        lambda texts: [counter.get().count(texts)],
        "n_tokens bigint",
        4 << 20,
    )
