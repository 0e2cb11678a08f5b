import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthroll.llm.addressable_codes import CodeReader, encode
from hearthroll.llm.queries import (
    WORD_TOKENIZER_FILE,
    token_files,
    resolve_tokenizer_path,
)
from hearthroll.llm.token_store import TokenStore
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, read_rows, to_tuples


def _make_reader(data, read_sizes=None):
    def read(offset, size):
        if read_sizes is not None:
            read_sizes.append(size)
        return data[offset : offset + size]

    return CodeReader(read)


def _expected_stored_tokens(documents, tokenizer_path, end_id):
    """Return ``(doc_id, start, ids)`` in document order, encoding each full text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = []
    start = 0
    for doc_id, text in documents:
        rows.append(
            (
                doc_id,
                start,
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id],
            )
        )
        start += len(rows[-1][2])
    return rows


@settings(deadline=None)
@given(
    st.integers(0, 1_600),
    st.sampled_from([None, [32], [8, 8, 8, 8], [1, 30, 1], [13, 19]]),
    st.data(),
)
def test_codes_round_trip_for_any_range(count, bit_widths, data):
    rng = np.random.default_rng(count)
    values = rng.integers(2**32, size=count, dtype=np.uint32) >> rng.integers(
        32, size=count, dtype=np.uint32
    )
    reader = _make_reader(encode(values, bit_widths))
    start, end = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    assert len(reader) == count and reader.between(0, count).tolist() == values.tolist()
    assert reader.between(start, end).tolist() == values[start:end].tolist()


def test_random_access_reads_few_bytes_and_small_ids_compress_well():
    values = np.minimum(np.random.default_rng(1).zipf(1.2, 200_000), 50_000).astype(
        np.uint32
    )
    codes, read_sizes = encode(values), []
    assert len(codes) < 1.4 * len(values)
    position = int(np.flatnonzero(values == 50_000)[-1])
    assert _make_reader(codes, read_sizes)[position] == 50_000 and sum(read_sizes) < 600


def test_raises_on_corrupt_codes_and_out_of_range_positions():
    codes = encode(np.arange(1_000, dtype=np.uint32))
    with pytest.raises(ValueError, match="cut off"):
        _make_reader(codes[:-100]).between(0, 1_000)
    with pytest.raises(ValueError, match="not directly addressable"):
        _make_reader(bytes(64))
    with pytest.raises(IndexError):
        _make_reader(codes)[1_000]


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_store_round_trips_by_document_and_token_position(
    spark, as_if_large, tmp_path, name, by_word
):
    texts = [
        None,
        "",
        " \n",
        "It's ΟΔΟΣ e\u0301 \u0301x\u00a0y\x1cz\v!",
        "a<|endoftext|>b 😀",
        generate_text(30_000, 0),
    ]
    documents = [(-3, "first"), *enumerate(texts), (9, "twice"), (9, "twice")]
    documents += [
        *((doc_id, generate_text(300, doc_id)) for doc_id in range(10, 30)),
        (None, "last"),
    ]
    expected = _expected_stored_tokens(
        documents, resolve_tokenizer_path(name), end_id=1
    )

    store = TokenStore(spark, str(tmp_path / "token store"))
    store.write(
        make_documents_df(spark, documents[::-1]),
        resolve_tokenizer_path(name),
        1,
        by_word,
    )
    assert store.manifest().count() > 1
    # Simulate an orphaned partial file left by a failed task.
    (tmp_path / "token store" / "tokens-00000-lost.dac").write_bytes(b"half")
    stored = to_tuples(store.documents().orderBy("start"))
    assert [
        (doc_id, start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, start, ids in stored
    ] == expected

    tokens = [token for _, _, ids in expected for token in ids]
    valid_positions = [*range(0, len(tokens), 499), len(tokens) - 1]
    positions_df = spark.createDataFrame(
        [(position,) for position in [*valid_positions, -1, len(tokens), None]],
        "position bigint",
    )
    assert_same_rows(
        store.tokens_at(positions_df),
        [(position, tokens[position]) for position in valid_positions],
    )


def test_store_is_replaced_only_by_successful_write(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    with pytest.raises(FileNotFoundError):
        store.documents()
    store.write(make_documents_df(spark, [(1, "old")]), tokenizer_path, 1)
    with pytest.raises(Exception, match="made-up outage"):
        store.write(
            make_documents_df(spark, [(2, "")]).withColumn(
                "text", F.raise_error("made-up outage")
            ),
            tokenizer_path,
            1,
        )
    assert to_tuples(store.documents().select("doc_id")) == [(1,)]
    store.write(make_documents_df(spark, [(3, "new")]), tokenizer_path, 1)
    assert to_tuples(store.documents().select("doc_id")) == [(3,)]


def test_query_matches_reference_tokenizer(spark, small_dir):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in _expected_stored_tokens(
            documents, resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=1
        )
    ]
    assert_same_rows(token_files(spark, small_dir), expected)
