"""Row-level expressions for null checks, sort keys and fingerprints."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of a SHA-256 hex digest. Only shorter strings are left unhashed, so they cannot collide with a digest.
_DIGEST_LENGTH = 64


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all columns are non-null."""
    return reduce(operator.and_, (F.isnotnull(name) for name in columns))


def all_blank(columns: Iterable[str]) -> Column:
    """Return true if every string column is null, empty or contains only spaces."""
    return reduce(
        operator.and_, (F.isnull(name) | (F.trim(name) == "") for name in columns)
    )


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return reduce(operator.add, (F.isnull(name).cast("int") for name in columns))


def sort_key(first: Column, columns: Iterable[str]) -> Column:
    """Build a struct that sorts by ``first`` and then by the columns, ascending with nulls last.

    Aggregating it with ``min`` selects one row per group with a map-side combine, and the columns can
    be extracted from the result by name.
    """
    fields = [first.alias("_first")]
    for name in columns:
        fields += [F.isnull(name).alias(f"_no_{name}"), F.col(name)]
    return F.struct(*fields)


def hash_if_long(text: Column) -> Column:
    """Return a comparison key: the text itself if shorter than 64 bytes, otherwise its SHA-256 hex digest."""
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def row_fingerprint(column_types: Mapping[str, str]) -> Column:
    """Compute a SHA-256 row hash for null-safe equality comparisons.

    Shuffling the hash instead of the row avoids sending long strings over the network.
    """
    # Adding zero normalizes -0.0 to 0.0; the two are equal but have different string representations.
    string_cols = [
        (F.col(name) + 0.0 if dtype == "double" else F.col(name)).cast("string")
        for name, dtype in column_types.items()
    ]
    # Prefix the lengths so that distinct rows never serialize to the same string, whatever their content.
    lengths = [F.coalesce(F.octet_length(column), F.lit(-1)) for column in string_cols]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *string_cols), 256))
