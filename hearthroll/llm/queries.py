"""Queries that run each operator on a full table in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.llm.decontamination import find_benchmark_passages
from hearthroll.llm.documents import text_or_empty
from hearthroll.llm.language import fit_dictionaries, identify_languages
from hearthroll.llm.line_dedup import remove_duplicate_lines
from hearthroll.llm.near_dedup import cluster_near_duplicates
from hearthroll.llm.neighbours import PermutationIndex
from hearthroll.llm.segmentation import sample_segmentations
from hearthroll.llm.substring_dedup import remove_repeated_substrings
from hearthroll.llm.token_counts import count_tokens
from hearthroll.llm.token_store import TokenStore
from hearthroll.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobRule,
    apply_url_rules,
    build_site_rules,
)
from hearthroll.storage.workspace import keeps_only_result, resolve_output_folder

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Site-specific rules as (verdict, host, path prefix).
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Blocklist for all other sites: typical spam hosts, login pages and downloads.
BLOCKED_URL_GLOBS = (
    "*casino**",
    "*pills**",
    "*spam**",
    "**/login",
    "**/login/**",
    "*/**.exe",
    "*/**.zip",
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the third of all ids held out from training. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def learn_and_identify_languages(docs: DataFrame) -> DataFrame:
    """Fit dictionaries on the training split, then run ``identify_languages`` on all documents."""
    return identify_languages(docs, fit_dictionaries(docs.filter(~is_held_out())))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    ).select("doc_id", "n_tokens")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site rule, falling back to the glob blocklist."""
    rules = [
        *build_site_rules(SITE_RULES),
        *(GlobRule(glob, BLOCK) for glob in BLOCKED_URL_GLOBS),
    ]
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging the held-out documents used to measure accuracy."""
    predictions = learn_and_identify_languages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with earlier documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_duplicate_lines(docs).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document and report whether they decode back to its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = sample_segmentations(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return encoded.select("doc_id", "samples", "round_trip")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the ids of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, and read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store = TokenStore(spark, resolve_output_folder(spark, output_dir, "tokens"))
    store.write(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    n_tokens = (F.length("ids") / 4).cast("bigint")
    return store.documents().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


@keeps_only_result
def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours by cosine of each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs).select(
        "doc_id", "class_id", "class_size", "keep"
    )
