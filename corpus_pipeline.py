"""Preprocessing pipeline that turns raw documents into training-ready token IDs.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All stages but
the last preserve the ``documents`` schema. Texts are never truncated, and empty input produces empty output.
Extra columns pass through regardless of name, and nulls outside ``text`` never cause a row to be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.llm.decontamination import find_benchmark_passages
from hearthroll.llm.line_dedup import remove_duplicate_lines
from hearthroll.llm.near_dedup import drop_near_duplicates
from hearthroll.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    learn_and_identify_languages,
    read_corpus_table,
    resolve_tokenizer_path,
)
from hearthroll.llm.segmentation import sample_segmentations
from hearthroll.storage.workspace import keeps_only_result, stage


def _packed(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the other columns in ``row`` so operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        "lang",
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts with no letters.

    The model is trained on the labelled documents, so every document is dropped if none are labelled. Ties between
    two languages are also dropped. Duplicate rows are either all kept or all dropped.
    """
    return _unpack_rows(
        learn_and_identify_languages(_packed(docs)).filter(~F.col("rejected"))
    )


def delete_copied_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and drop documents that become blank.

    ``n_chars`` is recomputed for edited texts. Texts that were already null or blank are kept. Duplicate rows are
    not deduplicated against each other, and null IDs sort last.
    """
    is_edited = F.col("n_removed_lines") > 0
    deduped_df = remove_duplicate_lines(_packed(docs)).filter(
        ~is_edited | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_edited, F.length("text")).otherwise(F.col("row.n_chars"))
    return _unpack_rows(
        deduped_df.withColumn("row", F.col("row").withField("n_chars", n_chars))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping a single row for the first document in each group.

    All blank texts form one group, while all null texts are kept. Null IDs sort last.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing ``benchmark`` passages. Null texts, empty texts and clean duplicate rows are kept."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return _unpack_rows(
        find_benchmark_passages(_packed(docs), benchmark_df).filter(F.col("n_hit") == 0)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece encodings and flag whether they decode to the original.

    A null or empty text yields one empty encoding, and duplicate rows get identical samples. The output columns
    ``samples`` and ``round_trip`` overwrite existing columns with the same names.
    """
    return sample_segmentations(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", delete_copied_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


@keeps_only_result
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *filter_stages, (_, encode) = STAGES
    for _, transform in filter_stages:
        docs = stage(transform(spark, docs, data_dir))
    return encode(spark, docs, data_dir)
