import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hearthroll.llm.lattice import Lattice, PieceTrie
from hearthroll.llm.queries import sampled_segmentations
from hearthroll.llm.segmentation import decode_pieces, sample_segmentations
from hearthroll.llm.vocabulary import Vocabulary
from tests.llm.corpus import collect_by_doc_id, make_documents_df, generate_text
from tests.support import read_rows

SCORES = {
    "▁": -2.5,
    "a": -1.25,
    "b": -1.75,
    "ab": -2.125,
    "▁a": -2.875,
    "ba": -3.25,
    "▁ab": -4.5,
}
ALPHA = 0.7


def _enumerate_segmentations(text):
    """Return every segmentation of the text mapped to its probability, computed by brute force."""

    def enumerate_paths(suffix):
        if not suffix:
            return [()]
        return [
            (piece, *tail)
            for piece in SCORES
            if suffix.startswith(piece)
            for tail in enumerate_paths(suffix[len(piece) :])
        ]

    weights = {
        path: math.exp(ALPHA * sum(map(SCORES.get, path)))
        for path in enumerate_paths(f" {text}".replace(" ", "▁"))
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


@pytest.fixture(scope="module")
def draw(unigram_model):
    vocabulary = Vocabulary(unigram_model(SCORES))

    def to_pieces(sample):
        return tuple(
            vocabulary.spellings[entry].decode().replace(" ", "▁")
            for entry in sample.entries
        )

    def draw_samples(text, num_samples, num_trials):
        lattice = Lattice(
            PieceTrie(vocabulary),
            vocabulary.words(pa.array([text] * num_trials)),
            ALPHA,
        )
        return [
            [(to_pieces(sample), sample) for sample in samples]
            for samples in lattice.sample(num_samples, list(range(num_trials)))
        ]

    return draw_samples


def test_returns_each_segmentation_once_when_count_exceeds_total(draw):
    expected = _enumerate_segmentations("aba ab")
    for samples in draw("aba ab", 100, 20):
        assert sorted(path for path, _ in samples) == sorted(expected)
        assert all(
            math.isclose(math.exp(sample.log_probability), expected[path])
            for path, sample in samples
        )
        assert all(sample.log_inclusion == 0 for _, sample in samples)


def test_distribution_matches_sampling_without_replacement(draw):
    probs = _enumerate_segmentations("ab a")
    num_trials = 8_000
    observed = Counter(
        (first, second) for (first, _), (second, _) in draw("ab a", 2, num_trials)
    )
    expected = {
        (a, b): num_trials * probs[a] * probs[b] / (1 - probs[a])
        for a in probs
        for b in probs
        if a != b
    }
    assert observed.keys() <= expected.keys()
    chi_square = sum(
        (observed[pair] - count) ** 2 / count for pair, count in expected.items()
    )
    assert chi_square < len(expected) + 4 * math.sqrt(2 * len(expected))


def test_inclusion_probabilities_give_unbiased_estimates(draw):
    mean_length = sum(
        len(path) * prob for path, prob in _enumerate_segmentations("aba ab").items()
    )
    estimates = [
        sum(
            len(path) * math.exp(sample.log_probability - sample.log_inclusion)
            for path, sample in samples
        )
        for samples in draw("aba ab", 5, 3_000)
    ]
    assert np.mean(estimates) == pytest.approx(
        mean_length, abs=4 * np.std(estimates) / math.sqrt(len(estimates))
    )


def test_samples_are_distinct_and_decodable_by_sentencepiece(
    spark, small_dir, piece_model
):
    processor = SentencePieceProcessor(model_file=piece_model)
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    rows = sampled_segmentations(spark, small_dir).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        first, second = (sample["ids"] for sample in row["samples"])
        assert row["round_trip"] and first != second
        assert processor.decode([first, second]) == [texts[row["doc_id"]]] * 2


def test_edge_case_texts_round_trip(spark, piece_model):
    texts = [
        None,
        "",
        " ",
        " lead  and trail ",
        "a\r\n\tb\0c",
        "𐍈😀 漢字",
        "<s><0x41>",
        "a▁b",
    ]
    texts += ["a" * 3_000, generate_text(30_000, 1)]
    encoded_df = sample_segmentations(
        make_documents_df(spark, texts), piece_model, count=3
    )
    rows = (
        decode_pieces(
            encoded_df.withColumn("ids", F.explode("samples.ids")), piece_model
        )
        .drop("samples")
        .collect()
    )
    assert all(row.decoded == (row.text or "").replace("▁", " ") for row in rows)
    assert {row.text for row in rows if not row.round_trip} == {"a▁b"}
    assert [row.ids for row in rows if not row.text] == [[], []]


def test_sampling_is_deterministic_per_key_and_independent_of_other_rows(
    spark, piece_model
):
    def collect_samples(*documents):
        encoded_df = sample_segmentations(
            make_documents_df(spark, documents), piece_model
        )
        return dict(encoded_df.select("doc_id", "samples.ids").collect())

    text = generate_text(200, 1)
    first_run = collect_samples((1, text), (2, text), (None, text))
    second_run = collect_samples((7, generate_text(99, 2)), (None, text), (2, text))
    assert first_run[1] != first_run[2]
    assert (second_run[2], second_run[None]) == (first_run[2], first_run[None])


def test_decode_handles_null_control_and_invalid_ids(spark, piece_model):
    letter_id, lead_byte_id = SentencePieceProcessor(
        model_file=piece_model
    ).piece_to_id(["a", "<0xC3>"])
    sequences = [
        None,
        [],
        [1, letter_id, 2],
        [letter_id, None],
        [letter_id, -5, 10**12],
        [lead_byte_id],
    ]
    ids_df = spark.createDataFrame(
        list(enumerate(sequences)), "doc_id bigint, ids array<bigint>"
    )
    decoded = collect_by_doc_id(
        decode_pieces(ids_df.coalesce(1), piece_model), "decoded"
    )
    assert decoded == dict(
        enumerate([None, "", "a", "a ⁇ ", "a ⁇  ⁇ ", "\N{REPLACEMENT CHARACTER}"])
    )
