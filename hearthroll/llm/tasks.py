"""Helpers for running vectorized code in Spark tasks on size-limited batches of rows.

A *kernel* takes one Arrow array per input column and returns one sequence per output column.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthroll.llm.arrays import run_bounds

Kernel = Callable[..., Iterable[Sequence]]
Resource = TypeVar("Resource")

SLICE_BYTES = 2 << 20


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


class WorkerSingleton(Generic[Resource]):
    """An expensive resource, such as an automaton, that is lazily built and cached once per Python worker."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Resource]) -> None:
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Resource:
        state = self._slot.value
        if "built" not in state:
            state["built"] = pickle.loads(state["recipe"])()
        return state["built"]


class WordCache:
    """Caches ``compute`` results for distinct words, and resets once the cache exceeds ``most_bytes``.

    Entries are stored in two Arrow arrays, which use a quarter of the memory of a dict of Python objects.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], most_bytes: int = 64 << 20
    ) -> None:
        self._compute = compute
        self._most_bytes = most_bytes
        self._known = None

    def _solve(self, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"word": words, "value": self._compute(words)})

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._known is None or self._known.nbytes > self._most_bytes:
            self._known = self._solve(words)
            return self._known["value"]
        input_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches([self._known, self._solve(words.take(misses))])
        return self._known["value"].take(cache_indices)


def _split_batch(
    batch: pa.RecordBatch, bounds: Sequence[int], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows spanned by ``bounds``, bisecting at inner bounds while a slice exceeds ``most_bytes``."""
    chunk = batch.slice(bounds[0], bounds[-1] - bounds[0])
    if len(bounds) > 2 and chunk.nbytes > most_bytes:
        yield from _split_batch(batch, bounds[: len(bounds) // 2 + 1], most_bytes)
        yield from _split_batch(batch, bounds[len(bounds) // 2 :], most_bytes)
    elif len(chunk):
        yield chunk


def split_batches(
    batches: Iterable[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in ``most_bytes`` or contains a single row."""
    for batch in batches:
        yield from _split_batch(batch, range(len(batch) + 1), most_bytes)


def _apply(kernel: Kernel, batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(kernel(*batch.columns), schema.types, strict=True)
    return pa.record_batch(
        [pa.array(values, data_type) for values, data_type in columns], schema=schema
    )


def with_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Kernel,
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema_ddl`` columns that a kernel computes for each row, overwriting columns of the same name."""
    result_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(result_type)
    result_col = temp_column_name()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield _apply(kernel, chunk, schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    kernel_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    arguments = F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(inputs))
    )
    new_columns = {name: F.col(result_col)[name] for name in result_type.names}
    return (
        df.withColumn(result_col, kernel_udf(arguments))
        .withColumns(new_columns)
        .drop(result_col)
    )


def map_rows(
    df: DataFrame, kernel: Kernel, schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply a kernel to all columns of ``df``. The kernel may return any number of rows."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, slice_bytes):
            yield _apply(kernel, chunk, schema)

    return df.mapInArrow(process_batches, schema_ddl)


def group_bounds(keys: pa.Array) -> np.ndarray:
    """Return ``run_bounds`` for numeric keys or structs of numeric fields."""
    fields = keys.flatten() if pa.types.is_struct(keys.type) else [keys]
    return run_bounds(*(field.to_numpy() for field in fields))


def group_slices(keys: pa.Array) -> Iterator[slice]:
    """Return a row slice for each run of equal keys."""
    return (slice(*bounds) for bounds in pairwise(group_bounds(keys).tolist()))


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Kernel,
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_rows``, but rows sharing a ``key`` are contiguous in one call. The caller must limit group size.

    Each call processes many groups, which is much cheaper than ``applyInArrow`` when groups are small.
    """
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            starts = group_bounds(batch[key])[:-1]
            for chunk in _split_batch(batch, starts, slice_bytes):
                yield _apply(kernel, chunk, schema)
            pending = [batch.slice(starts[-1])]
        for chunk in pending:
            yield _apply(kernel, chunk, schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_batches, schema_ddl)
    )
