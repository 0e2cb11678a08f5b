import zlib

import pytest

from hearthroll.llm.language import (
    CompressionClassifier,
    fit_dictionaries,
    identify_languages,
)
from hearthroll.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    words,
    write_corpus,
)
from tests.support import read_rows, to_tuples

DICTIONARIES = {
    language: generate_text(3_000, "training", language).encode()
    for language in SYLLABLES
}


def _is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == _is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = [
        (doc_id, generate_text(80, doc_id), "leak" if _is_held_out(doc_id) else "en")
        for doc_id in range(20)
    ]
    assert {
        row.lang_pred
        for row in document_languages(
            spark, write_corpus(tmp_path, documents)
        ).collect()
    } == {"en"}


def test_rejects_low_margin_predictions_and_texts_without_letters(spark):
    texts = [generate_text(60, 1, "de"), "漢字" * 50, None, "", "12 + 34 = 46!"]
    rows = (
        identify_languages(make_documents_df(spark, texts), DICTIONARIES)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected for row in rows] == [False, True, True, True, True]
    assert rows[0].lang_pred == "de" and rows[1].lang_pred in DICTIONARIES
    assert {(row.lang_pred, row.score) for row in rows[2:]} == {("und", 0.0)}


def test_long_text_is_scored_in_full_with_stable_margin():
    classify = CompressionClassifier(DICTIONARIES).classify
    assert classify(" ".join(words(5_000, 1, "en") + words(50_000, 1, "de")))[0] == "de"
    assert classify(generate_text(100_000, 2))[1] == pytest.approx(
        classify(generate_text(1_000, 2))[1], abs=0.03
    )


def test_tie_selects_first_dictionary_with_zero_margin():
    assert CompressionClassifier(
        {"b": DICTIONARIES["en"], "a": DICTIONARIES["en"]}
    ).classify(generate_text(50, 1)) == ("b", 0)


def test_predicts_undetermined_without_usable_training_data(spark):
    unusable_df = spark.createDataFrame(
        [(generate_text(20, 1), None), (None, "en"), ("123", "de")],
        "text string, lang string",
    )
    predictions_df = identify_languages(
        unusable_df.coalesce(1), fit_dictionaries(unusable_df)
    )
    assert set(to_tuples(predictions_df.select("lang_pred", "rejected"))) == {
        ("und", True)
    }


def test_fit_limits_model_size_and_deduplicates_texts(spark):
    rows = [(generate_text(500, seed), "en") for seed in range(40)] + [
        ("Zu gelich", "de")
    ] * 39
    labelled_df = spark.createDataFrame(rows, "text string, lang string")
    dictionaries = fit_dictionaries(labelled_df, sample_rows=4, dictionary_chars=1_000)
    assert len(dictionaries["en"]) <= 1_003 and dictionaries["de"] == b"zu gelich"
    assert list(dictionaries) == ["en", "de"]
    with pytest.raises(ValueError, match="more than 1"):
        fit_dictionaries(labelled_df, most_languages=1)
