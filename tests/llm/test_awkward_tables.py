"""Edge cases shared by all operators: empty tables, nulls, duplicate rows and column name conflicts."""

import pytest
from pyspark.sql import functions as F

from hearthroll.llm import queries
from hearthroll.llm.line_dedup import remove_duplicate_lines
from hearthroll.llm.token_counts import count_tokens
from tests.llm.corpus import make_documents_df, generate_text, write_corpus
from tests.support import assert_same_rows, to_tuples

PER_DOCUMENT_QUERIES = [
    queries.token_counts,
    queries.document_languages,
    queries.deduplicated_lines,
    queries.repeated_substrings,
    queries.sampled_segmentations,
    queries.benchmark_contamination,
    queries.token_files,
    queries.near_duplicates,
]
# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "n_tokens host path rule verdict glob lang_pred score rejected held_out n_lines n_removed_lines kept removed "
    "samples round_trip n_words n_hit item_ids spans start ids rank query_id class_id class_size keep doc id digest "
    "content node row rows count size blocks lines starts ends anchor signature permutation shard block _0 a.b a`b"
).split()
TEXT = generate_text(60, 1)
DOCUMENTS = [
    (1, TEXT, "en"),
    (1, TEXT, "en"),
    (2, TEXT, None),
    (3, generate_text(60, 2), "en"),
    (3, generate_text(60, 3, "de"), "de"),
    (None, TEXT, "en"),
    (None, None, None),
    (4, None, "en"),
    (5, "", "en"),
    (2**63 - 1, "\0", ""),
    (-(2**63), "x" * 20_000, "en"),
]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def clashing_dir(spark, tmp_path_factory):
    pages = [(1, "http://example.com/en/")] * 2 + [(None, None)]
    embeddings = [(0, [1.0, 0.0])] * 2 + [
        (1, [0.0, 2.0]),
        (None, [1.0, 1.0]),
        (50, None),
    ]
    source_dir = write_corpus(
        tmp_path_factory.mktemp("plain"),
        DOCUMENTS,
        [(1, TEXT), (None, None)],
        pages,
        embeddings,
    )
    output_dir = str(tmp_path_factory.mktemp("clashing"))
    for table in ("documents", "benchmark", "pages", "embeddings"):
        with_conflicting_columns(
            queries.read_corpus_table(spark, source_dir, table)
        ).write.parquet(f"{output_dir}/{table}.parquet")
    return output_dir


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.url_verdicts, queries.nearest_embeddings]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_row_and_same_result_for_duplicates(
    spark, clashing_dir, query
):
    result_df = query(spark, clashing_dir).drop("start", "text")
    rows = to_tuples(result_df)
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in DOCUMENTS])
    unpopulated_rows = [
        row for row in rows if any(value in (None, "mine") for value in row[1:])
    ]
    assert unpopulated_rows == (
        [(None, None, 1, True)] if query is queries.near_duplicates else []
    )
    first, second = (row for row in rows if row[0] == 1)
    assert first == second


def test_page_and_embedding_queries_handle_edge_cases(spark, clashing_dir):
    blocked = (1, "example.com", "/en/", "example.com/en/", "block")
    assert_same_rows(
        queries.url_verdicts(spark, clashing_dir),
        [blocked, blocked, (None, "", "", None, "allow")],
    )
    assert_same_rows(queries.nearest_embeddings(spark, clashing_dir), [(0, 1, 1, 0.0)])


def test_outputs_overwrite_conflicting_columns_and_preserve_others(spark, piece_model):
    docs_df = with_conflicting_columns(make_documents_df(spark, ["a", "a"]))
    rows = (
        count_tokens(remove_duplicate_lines(docs_df), piece_model)
        .orderBy("doc_id")
        .collect()
    )
    expected_outputs = {
        "doc_id": 1,
        "text": "",
        "n_tokens": 0,
        "n_lines": 1,
        "n_removed_lines": 1,
    }
    assert rows[1].asDict() == {
        **dict.fromkeys(CONFLICTING_COLUMNS, "mine"),
        **expected_outputs,
    }


def test_invalid_utf8_is_read_as_replacement_characters(spark, piece_model):
    # Simulate corruption by truncating the text in the middle of a multi-byte character.
    corrupt_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"caf\xc3").cast("string").alias("text")
    )
    valid_df = corrupt_df.withColumn("text", F.lit("caf\N{REPLACEMENT CHARACTER}"))
    actual, expected = (
        to_tuples(count_tokens(df, piece_model).drop("text"))
        for df in (corrupt_df, valid_df)
    )
    assert actual == expected
