import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthroll.llm.decontamination import PassageScanner, find_benchmark_passages
from hearthroll.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    run_reference_sql,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (2, "one two three four five", "Forty-Two"),
    (10, "three four five six", None),
    (10, "three four five six", None),
    (3, "Ärger", "?!"),
    (None, "nobody owns this", ""),
]


@pytest.mark.parametrize("automaton_bytes", [1 << 19, 30])
def test_spans_are_offsets_into_original_text(spark, automaton_bytes):
    cases = {
        "😀 é: ONE, two…x one -- Two\nthree.": (7, 3, ["2"], ["one -- Two\nthree"]),
        "two three four five six seven": (
            6,
            5,
            ["10", "2"],
            ["two three four five six"],
        ),
        "(forty two) forty  TWO": (4, 4, ["2"], ["forty two", "forty  TWO"]),
        "Ärger ärger Ärgernis": (3, 1, ["3"], ["Ärger"]),
        "none two threes": (3, 0, [], []),
        "Nobody owns this": (3, 3, [], ["Nobody owns this"]),
        "": (0, 0, [], []),
        None: (0, 0, [], []),
    }
    benchmark_df = spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id bigint, question string, answer string"
    ).coalesce(1)
    result_df = find_benchmark_passages(
        make_documents_df(spark, cases),
        benchmark_df,
        3,
        ["question", "answer"],
        automaton_bytes,
    )
    assert {
        row.text: (
            row.n_words,
            row.n_hit,
            row.item_ids,
            [row.text[start:end] for start, end in row.spans],
        )
        for row in result_df.collect()
    } == cases


@given(
    st.lists(st.text("abc", max_size=14), max_size=4),
    st.text("abcd", max_size=40),
    st.integers(1, 7),
)
def test_scanner_matches_brute_force(items, text, ngram_size):
    matches = [
        (str(item_id), range(start, start + len(ngram)))
        for item_id, item in enumerate(items)
        for ngram in (
            item[offset : offset + ngram_size]
            for offset in range(max(1, len(item) - ngram_size + 1))
        )
        for start in range(len(text))
        if ngram and text.startswith(ngram, start)
    ]
    scanner = PassageScanner(
        [(str(item_id), " ".join(item)) for item_id, item in enumerate(items)],
        ngram_size,
    )
    _, n_hit, item_ids, _ = scanner.scan(" ".join(text).encode(), [], [])
    assert n_hit == len(
        {position for _, positions in matches for position in positions}
    )
    assert item_ids == sorted({item_id for item_id, _ in matches})


def test_distinguishes_words_with_colliding_symbols():
    vocabulary = [f"w{i}" for i in range(70_000)]
    scanner = PassageScanner([("long", " ".join(vocabulary)), ("short", "w255")], 10)
    assert scanner.scan(" ".join(reversed(vocabulary)).encode(), [], [])[:3] == (
        70_000,
        1,
        ["short"],
    )


def test_automaton_has_at_most_one_state_per_benchmark_word():
    assert (
        PassageScanner(
            [(str(item_id), generate_text(50, item_id)) for item_id in range(200)], 10
        ).states
        <= 200 * 50
    )


def test_ignores_nine_word_overlap_and_detects_match_at_end_of_long_text(
    spark, tmp_path
):
    item = words(15, "item")
    long_text = " ".join(words(100_000, 1) + item[2:13])
    documents = [(1, " ".join(item[:9]), "en"), (2, long_text, "en"), (3, None, None)]
    corpus_dir = write_corpus(
        tmp_path, documents, benchmark=[(7, " ".join(item)), (8, None)]
    )
    result_df = benchmark_contamination(spark, corpus_dir)
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "contaminated"),
        [(1, 0, False), (2, 11, True), (3, 0, False)],
    )


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir)
    assert_same_rows(result_df, run_reference_sql(benchmark_contamination, sample_dir))
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        get_physical_plan(result_df.filter("contaminated")).count("ArrowEvalPython")
        == 1
    )


def test_unknown_words_after_short_item_do_not_match():
    scanner = PassageScanner([("1", "a b c d e")], 10)
    assert scanner.scan(b"a b c d e v w x y z", [], [])[:3] == (10, 5, ["1"])
