import itertools

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from hearthroll.llm.queries import token_counts
from hearthroll.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import collect_by_doc_id, make_documents_df, generate_text
from tests.support import get_physical_plan, read_rows


def test_counts_match_sentencepiece(spark, small_dir, unigram_model):
    processor = SentencePieceProcessor(model_proto=unigram_model())
    expected = {
        row["doc_id"]: len(processor.encode(row["text"]))
        for row in read_rows(small_dir, "documents")
    }
    counts_df = token_counts(spark, small_dir)
    assert collect_by_doc_id(counts_df, "n_tokens") == expected
    assert "Exchange" not in get_physical_plan(counts_df)


def test_handles_edge_case_and_very_long_texts(spark, piece_model, unigram_model):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "a\r\n\tb\0c",
        "▁mark",
        "𐍈😀 漢字 ﬁ",
        "<s><0x41>",
    ]
    texts += ["a" * 9_000, generate_text(40_000, 1)]
    processor = SentencePieceProcessor(model_proto=unigram_model())
    expected = {
        doc_id: len(processor.encode(text or "")) for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_doc_id(
            count_tokens(make_documents_df(spark, texts), piece_model), "n_tokens"
        )
        == expected
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_tie_breaking_and_unknown_characters_match_sentencepiece(
    unigram_model, byte_fallback
):
    # Scores proportional to length make all segmentations tie, so the count depends only on tie-breaking.
    pieces = ["▁", "a", "b", "ab", "ba", "aab", "▁ab", "abba", "bé"]
    model = unigram_model({piece: -1.5 * len(piece) for piece in pieces}, byte_fallback)
    texts = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product("ab é?", repeat=size)
    ]
    expected = [
        len(ids) for ids in SentencePieceProcessor(model_proto=model).encode(texts)
    ]
    assert TokenCounter(model).count(pa.array(texts)).tolist() == expected
