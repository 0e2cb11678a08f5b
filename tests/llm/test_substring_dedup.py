import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthroll.llm.queries import repeated_substrings
from hearthroll.llm.substring_dedup import remove_repeated_substrings
from hearthroll.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, read_rows

_REPETITIVE_BYTES = st.lists(
    st.tuples(st.binary(max_size=4), st.integers(1, 30)), max_size=8
).map(lambda runs: b"".join(pattern * repeats for pattern, repeats in runs) * 2)


def _deduplicate_brute_force(documents, length):
    """Return the retained bytes and removed spans for each document ID, tracking every window in a set."""
    seen, results = set(), {}
    for doc_id, text in sorted(documents):
        data = (text or "").encode()
        is_removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                is_removed[start : start + length] = [True] * length
            seen.add(window)
        runs = [
            list(run)
            for removed, run in itertools.groupby(
                range(len(data)), is_removed.__getitem__
            )
            if removed
        ]
        retained = bytes(byte for byte, removed in zip(data, is_removed) if not removed)
        results[doc_id] = (retained, [(run[0], run[-1] + 1) for run in runs])
    return results


def _deduplicate(spark, documents, **options):
    rows = remove_repeated_substrings(
        make_documents_df(spark, documents), **options
    ).collect()
    return [
        (row.doc_id, (bytes(row.kept), list(map(tuple, row.removed)))) for row in rows
    ]


@settings(deadline=None)
@given(_REPETITIVE_BYTES, st.sampled_from([1, 9, 40, 10_000]))
def test_suffixes_are_sorted_to_requested_depth(data, depth):
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


@pytest.mark.parametrize(("length", "anchor_bytes"), [(12, 1 << 17), (12, 30), (1, 30)])
def test_dense_repeats_match_brute_force_regardless_of_anchor_splitting(
    spark, as_if_large, length, anchor_bytes
):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aé\0", [8, 5, 1], k=rng.randrange(150))) for _ in range(80)
    ]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = _deduplicate(spark, documents, length=length, anchor_bytes=anchor_bytes)
    assert dict(actual) == _deduplicate_brute_force(documents, length)


def test_handles_boundaries_overlaps_and_very_long_texts(spark):
    passage = generate_text(40, 1)
    long_text = generate_text(22_000, 2)
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        passage[100:160],
        passage[
            160:220
        ],  # Would complete a window with the previous text, but windows never span documents.
        "a" * 100,
        "b" * 101,
        "ab" * 70_000,
        long_text + long_text[65_000:66_000],
        "#" + long_text[3:],
        None,
        "",
    ]
    actual = dict(_deduplicate(spark, texts))
    assert actual == _deduplicate_brute_force(enumerate(texts), 100)
    assert [actual[doc_id][1] for doc_id in range(1, 8)] == [
        [],
        [(1, 101)],
        [],
        [],
        [],
        [(1, 101)],
        [(2, 140_000)],
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(spark):
    text = generate_text(40, 1)
    actual = sorted(_deduplicate(spark, [(None, text), (9, text), (9, text)]), key=str)
    assert actual == [(9, (text.encode(), []))] * 2 + [(None, (b"", [(0, len(text))]))]


def test_query_matches_brute_force(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (retained, spans) in _deduplicate_brute_force(
            texts.items(), 100
        ).items()
    ]
    assert_same_rows(repeated_substrings(spark, small_dir), expected)
