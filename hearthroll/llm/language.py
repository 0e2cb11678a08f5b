"""Compression-based language identification: a text compresses best with a dictionary in its own language."""

from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthroll.llm.documents import text_or_empty
from hearthroll.llm.tasks import WorkerSingleton, with_kernel_columns

UNDETERMINED = "und"

# Texts are compressed in blocks of this size. In a single long frame, a text's own history would soon
# outweigh the dictionary, and the margin between languages would shrink with text length.
_BLOCK_BYTES = 4096
# Tuned to find the short matches (a syllable or two) that distinguish languages.
_COMPRESSION_LEVEL, _SHORTEST_MATCH = 6, 4
_EXCERPT_CHARS = 2048


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_rows: int = 256,
    dictionary_chars: int = 100_000,
    most_languages: int = 500,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from sampled excerpts, most frequent language first.

    Samples at most ``sample_rows`` rows per language by hashing texts into that many buckets and keeping
    the minimum hash in each. This allows partial aggregation, samples a duplicated text only once, and
    depends only on the text and label. Rows with a null label or no letters are ignored. To bound the
    model size, raises ``ValueError`` if there are more than ``most_languages`` distinct labels.
    """
    text = text_or_empty()
    digest = F.xxhash64(text_or_empty())
    start = (
        F.pmod(
            F.shiftright(digest, 16),
            F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(0)) + 1,
        )
        + 1
    )
    candidate = F.struct(
        digest.alias("digest"),
        F.substring(text, start.cast("int"), _EXCERPT_CHARS).alias("excerpt"),
    )
    chars_per_excerpt = F.ceil(dictionary_chars / F.size("excerpts")).cast("int")
    content = F.array_join(
        F.transform("excerpts", lambda excerpt: F.left(excerpt, chars_per_excerpt)),
        "\n",
    )
    languages = (
        labelled_docs.filter(F.isnotnull("lang") & text.rlike(r"\p{L}"))
        .select(
            F.col("lang").cast("string"),
            F.pmod(digest, sample_rows).alias("slot"),
            candidate.alias("drawn"),
        )
        .groupBy("lang", "slot")
        .agg(F.min("drawn").alias("drawn"), F.count("*").alias("rows"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list("drawn"))["excerpt"].alias("excerpts"),
            F.sum("rows").alias("rows"),
        )
        .orderBy(F.desc("rows"), "lang")
        .select("lang", content)
        .take(most_languages + 1)
    )
    if len(languages) > most_languages:
        raise ValueError(f"The labels name more than {most_languages} languages")
    return {language: sample.lower().encode() for language, sample in languages}


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses ``content`` as its dictionary and writes minimal frame headers."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=_SHORTEST_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class CompressionClassifier:
    """Predicts the language whose dictionary compresses the lowercased text to the fewest bytes."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self._compressors = {
            language: _build_compressor(content)
            for language, content in dictionaries.items()
        }
        self._unprimed = _build_compressor(b"")

    def classify(self, text: str) -> tuple[str | None, float]:
        """Return the predicted language, or None, and the fraction of bytes saved relative to the runner-up."""
        if not self._compressors or not any(map(str.isalpha, text)):
            return None, 0.0
        data = memoryview(text.lower().encode())
        blocks = [
            data[start : start + _BLOCK_BYTES]
            for start in range(0, len(data), _BLOCK_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(block)) for block in blocks)

        sizes = {
            language: compressed_size(compressor)
            for language, compressor in self._compressors.items()
        }
        best, *others = sorted(sizes, key=sizes.get)
        runner_up_size = sizes[others[0]] if others else compressed_size(self._unprimed)
        return best, max(0.0, 1 - sizes[best] / runner_up_size)


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each full ``text`` and add ``lang_pred``, ``score`` and ``rejected``, without a shuffle.

    The score is a margin from 0 to 1: the fraction of bytes the best language saves over the second best.
    With only one language, the baseline is compression without a dictionary. A text is rejected if its margin
    is below ``min_margin``, in which case ``lang_pred`` is low-confidence. Ties have margin 0 and resolve to the
    first dictionary. A text that is null or has no letters is labelled ``und``, scored 0 and rejected, as is
    every text when ``dictionaries`` is empty.

    Returns one row per input row, so duplicates are preserved and empty input gives empty output. Existing columns
    named like the three output columns are overwritten; all others pass through unchanged, including nulls.
    """
    classifier = WorkerSingleton(
        docs.sparkSession, lambda: CompressionClassifier(dictionaries)
    )

    def classify_batch(texts: pa.Array) -> tuple:
        predictions = map(classifier.get().classify, texts.to_pylist())
        rows = (
            (
                (UNDETERMINED, margin, True)
                if language is None
                else (language, margin, margin < min_margin)
            )
            for language, margin in predictions
        )
        return tuple(zip(*rows))

    return with_kernel_columns(
        docs,
        [text_or_empty()],
        classify_batch,
        "lang_pred string, score double, rejected boolean",
    )
