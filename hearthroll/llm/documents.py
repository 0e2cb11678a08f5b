"""Document identity and ordering, shared by the operators that compare documents.

A document is a distinct pair of an integer ``doc_id`` and a ``text``. Identical rows are therefore treated as
one document rather than as duplicates of each other, and all get the same result. Documents are ordered by
ID, nulls last, with ties broken by a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthroll.llm.tasks import Kernel, with_kernel_columns, temp_column_name

KEY_TYPE = "struct<id: bigint, digest: bigint>"

_MAX_DOC_ID = 2**63 - 1


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8, which Spark strings can contain, replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def text_or_empty() -> Column:
    """Return ``valid_utf8_text`` with nulls replaced by the empty string."""
    return F.coalesce(valid_utf8_text(), F.lit(""))


def document_key() -> Column:
    """Return a non-null key that identifies a row's document and sorts in document order."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("digest"))


def annotate_with_matches(
    docs: DataFrame, matches: DataFrame, kernel: Kernel, output_schema: str
) -> DataFrame:
    """Left-join ``matches`` to ``docs`` and add the ``output_schema`` columns computed by ``kernel``.

    ``matches`` must have at most one row per ``doc`` key. Its other columns are passed to the
    kernel after the text, and are null for unmatched documents.
    """
    aliases = {name: temp_column_name() for name in matches.columns}
    # Matches grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    lookup = matches.withColumnsRenamed(aliases).hint("shuffle_hash")
    joined = docs.join(lookup, document_key() == F.col(aliases["doc"]), "left")
    inputs = [
        valid_utf8_text(),
        *(F.col(alias) for name, alias in aliases.items() if name != "doc"),
    ]
    return with_kernel_columns(joined, inputs, kernel, output_schema).drop(
        *aliases.values()
    )
