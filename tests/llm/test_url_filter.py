import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthroll.llm.queries import url_verdicts
from hearthroll.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    GlobRule,
    apply_url_rules,
    build_site_rules,
)
from tests.llm.corpus import run_reference_sql, write_corpus
from tests.support import assert_same_rows, to_tuples

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "http://example.com/en/1?x=/y": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "https://A.B.Example.COM/en/#top": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    "http://www.example.com/en/1": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
    "http://example.com": ("example.com", "", None, ALLOW),
    "http://example.com?/en/": ("example.com", "", None, ALLOW),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
    "http://example.org/x.net/es/": ("example.org", "/x.net/es/", None, ALLOW),
    "://net/fr/é\nhttp://x/": ("net", "/fr/é\nhttp://x/", "net/fr/", BLOCK),
    "http://É.spam.example.org/": ("É.spam.example.org", "/", None, BLOCK),
    "http://example.org/a/setup.exe": ("example.org", "/a/setup.exe", None, BLOCK),
    "http://example.net/es/"
    + "x" * 30_000: ("example.net", "/es/" + "x" * 30_000, "net/es/", BLOCK),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def _glob_to_regex(glob):
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    return re.sub(
        r"\*+|.",
        lambda m: ".*" if len(m[0]) > 1 else wildcards.get(m[0], re.escape(m[0])),
        glob,
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab/.é*?", max_size=9), max_size=40),
    st.lists(st.text("ab/.éж", max_size=9), max_size=30),
)
def test_glob_automaton_matches_regex_reference(globs, urls):
    patterns = [*map(_glob_to_regex, globs), ".*"]
    expected = [
        [bool(re.fullmatch(pattern, url)) for pattern in patterns].index(True)
        for url in urls
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(urls, pa.string())).tolist()
        == expected
    )


def test_automaton_state_bits_carry_across_word_boundaries():
    globs = [f"*.site{i}.example/{'p' * 70}?*" for i in range(300)]
    urls = [f"www.site{i}.example/{'p' * 70}age" for i in range(301)]
    assert GlobAutomaton(globs).first_match(pa.array(urls)).tolist() == list(range(301))


def test_url_verdicts_match_expected_cases(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, pages=list(enumerate(CASES)))
    expected = [(page_id, *outcome) for page_id, outcome in enumerate(CASES.values())]
    assert_same_rows(url_verdicts(spark, corpus_dir), expected)
    assert_same_rows(run_reference_sql(url_verdicts, corpus_dir), expected)


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        url_verdicts(spark, sample_dir), run_reference_sql(url_verdicts, sample_dir)
    )


def test_rule_without_path_matches_entire_site_and_block_wins_ties(spark):
    rules = build_site_rules(
        [(ALLOW, "a.example", ""), (ALLOW, "b.example", "/"), (BLOCK, "b.example", "/")]
    )
    urls = ["x://a.example", "x://a.example/1", "x://a.examples/", "x://b.example/"]
    verdicts_df = apply_url_rules(
        spark.createDataFrame([(url,) for url in urls], "url string").coalesce(1),
        rules,
        default=BLOCK,
    )
    assert to_tuples(verdicts_df.select("rule", "verdict")) == [
        ("a.example", ALLOW),
        ("a.example", ALLOW),
        (None, BLOCK),
        ("b.example/", BLOCK),
    ]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="maybe"):
        apply_url_rules(
            spark.createDataFrame([], "url string"), [GlobRule("**", "maybe")]
        )
