"""Sample distinct SentencePiece segmentations for subword regularization, and decode token ids to text."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthroll.llm.arrays import lengths_to_offsets
from hearthroll.llm.documents import text_or_empty
from hearthroll.llm.lattice import Lattice, PieceTrie
from hearthroll.llm.tasks import WorkerSingleton, with_kernel_columns
from hearthroll.llm.vocabulary import Vocabulary

_OUTPUT_SCHEMA = "samples array<struct<ids: array<int>, log_probability: double, log_inclusion: double>>, round_trip boolean"


def _sample_batch(
    trie: PieceTrie, texts: pa.Array, seeds: pa.Array, count: int, alpha: float
) -> tuple:
    vocabulary = trie.vocabulary
    lattice = Lattice(trie, vocabulary.words(texts), alpha)
    samples_by_text = lattice.sample(count, seeds.to_numpy().astype(np.uint64).tolist())
    offsets = lengths_to_offsets([len(samples) for samples in samples_by_text])
    paths, log_probabilities, log_inclusions = zip(
        *(sample for samples in samples_by_text for sample in samples)
    )
    ids = [vocabulary.ids_of(path) for path in paths]
    sequences = pa.ListArray.from_arrays(
        lengths_to_offsets([len(path) for path in ids]), np.concatenate(ids)
    )
    samples = pa.StructArray.from_arrays(
        [sequences, log_probabilities, log_inclusions],
        ["ids", "log_probability", "log_inclusion"],
    )
    decoded = vocabulary.decode(sequences)
    round_trip = [
        all(decoded_text == text for decoded_text in decoded[start:end])
        for text, (start, end) in zip(texts.to_pylist(), pairwise(offsets))
    ]
    return pa.ListArray.from_arrays(offsets, samples), round_trip


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    count: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
) -> DataFrame:
    """Add ``samples``: ``count`` distinct segmentations of each full ``text``, sampled without replacement.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``.
    Samples are returned in draw order, each with ``ids``, ``log_probability`` and ``log_inclusion``
    (its log inclusion probability). Weighting by probability divided by inclusion probability gives unbiased
    estimates. ``round_trip`` indicates whether every sample decodes to the text; it is false only where the
    model itself is lossy, such as for a literal ``▁``. No shuffle is required.

    Sampling depends only on the text, ``seed`` and the value of ``key_col``, so task retries and duplicate rows give
    the same result; null keys are valid. A text with fewer than ``count`` segmentations returns all of them, each with
    inclusion probability 1. A null or empty text has one sample with no ids. Returns one row per input row, so empty
    input gives empty output. Existing columns with the two output names are replaced; all others pass through.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    model = Path(model_path).read_bytes()
    trie = WorkerSingleton(docs.sparkSession, lambda: PieceTrie(Vocabulary(model)))
    inputs = [text_or_empty(), F.xxhash64(F.lit(seed), F.col(key_col).cast("string"))]
    return with_kernel_columns(
        docs,
        inputs,
        lambda texts, seeds: _sample_batch(trie.get(), texts, seeds, count, alpha),
        _OUTPUT_SCHEMA,
    )


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode the token ids in ``ids_col`` to text, adding or replacing the ``decoded`` column.

    A null list decodes to null and an empty list to an empty string. Control ids are skipped. Null and unknown
    ids decode to ``⁇``, and invalid byte sequences to U+FFFD.
    """
    model = Path(model_path).read_bytes()
    vocabulary = WorkerSingleton(df.sparkSession, lambda: Vocabulary(model))
    inputs = [F.col(ids_col).cast("array<bigint>")]
    return with_kernel_columns(
        df,
        inputs,
        lambda sequences: [vocabulary.get().decode(sequences)],
        "decoded string",
    )
