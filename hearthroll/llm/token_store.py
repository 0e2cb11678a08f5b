"""Binary storage for a tokenized corpus, with random access to any token without decoding adjacent ones.

A store is a folder of ``.dac`` files and a Parquet ``manifest``. Each file contains complete documents::

    number of documents (i64)
    per document:  doc_id (i64), whether the id is null (u8), number of tokens (u32)
    the token ids, as directly addressable codes

Each task attempt writes uniquely named files, and only files listed in the manifest, which is published last,
belong to the store. Task retries and failed runs therefore cannot corrupt it.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthroll.llm.addressable_codes import CodeReader, encode
from hearthroll.llm.arrays import unflatten_bytes, lengths_to_offsets, run_bounds
from hearthroll.llm.documents import document_key, text_or_empty
from hearthroll.llm.tasks import WorkerSingleton, group_slices, map_rows, split_batches
from hearthroll.llm.text_encoder import TOKEN_DTYPE, TextEncoder
from hearthroll.storage.filesystem import qualify_path
from hearthroll.storage.task_files import TaskFolder
from hearthroll.storage.versions import VersionedFolder, publish
from hearthroll.storage.workspace import stage, temporary_stages

_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_TOKENS_PER_BATCH = 1 << 18
# Positions are matched to files with an equi-join on blocks of 2**_BLOCK_BITS tokens.
_BLOCK_BITS = 22


def _write_file(folder: str, entries: np.ndarray, ids: np.ndarray) -> str:
    name = f"tokens-{TaskContext.get().partitionId():05d}-{uuid4().hex}.dac"
    TaskFolder(folder).write(
        name, [len(entries).to_bytes(8, "little"), entries.tobytes(), encode(ids)]
    )
    return name


class _TokenFile:
    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._entry_bytes = (
            int.from_bytes(file.read_at(8, 0), "little") * _ENTRY_DTYPE.itemsize
        )
        self.tokens = CodeReader(
            lambda offset, size: file.read_at(size, 8 + self._entry_bytes + offset)
        )

    def entries(self) -> np.ndarray:
        return np.frombuffer(self._file.read_at(self._entry_bytes, 8), _ENTRY_DTYPE)


@contextmanager
def _open_file(folder: str, name: str) -> Iterator[_TokenFile]:
    with TaskFolder(folder).open(name) as file:
        yield _TokenFile(file)


def _encode_file_contents(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    file_tokens: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode a task's documents and yield the entries and token ids for each output file."""
    entries, ids = [], []
    for batch in split_batches(batches, 4 << 20):
        batch_ids, offsets = encoder.encode(batch["text"])
        doc_ids = batch["doc_id"]
        columns = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets) + 1]
        entries.append(np.rec.fromarrays(columns, _ENTRY_DTYPE))
        ids.append(np.insert(batch_ids, offsets[1:], end_id))
        if sum(map(len, ids)) >= file_tokens:
            yield np.concatenate(entries), np.concatenate(ids)
            entries, ids = [], []
    if entries:
        yield np.concatenate(entries), np.concatenate(ids)


def _read_document_batches(
    file: _TokenFile, base_offset: int
) -> Iterator[pa.RecordBatch]:
    entries = file.entries()
    offsets = lengths_to_offsets(entries["n_tokens"])
    batch_bounds = run_bounds(offsets[:-1] // _TOKENS_PER_BATCH)
    for start, end in pairwise(batch_bounds):
        ids = file.tokens.between(int(offsets[start]), int(offsets[end]))
        doc_ids = pa.array(
            entries["doc_id"][start:end].copy(),
            mask=entries["is_null"][start:end].copy(),
        )
        packed = unflatten_bytes(
            ids, (offsets[start : end + 1] - offsets[start]) * TOKEN_DTYPE.itemsize
        ).cast(pa.binary())
        yield pa.record_batch(
            [doc_ids, base_offset + offsets[start:end], packed],
            ["doc_id", "start", "ids"],
        )


class TokenStore:
    """A folder of token files that can be read from any Spark session."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = qualify_path(spark, folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        by_word: bool = False,
        file_tokens: int = 1 << 22,
    ) -> None:
        """Encode each ``text`` in full without special tokens, append ``end_id``, and write in ``doc_id`` order.

        Set ``by_word`` if the tokenizer discards whitespace, so each distinct word is encoded only once.
        Files roll over once they reach ``file_tokens`` tokens. Texts are shuffled once, to range-partition by id.

        All rows are stored, including duplicates. Null text is treated as empty and stored as just ``end_id``. Null ids
        sort last, and different texts with the same id are ordered by hash. Other columns are ignored, and empty
        input creates an empty store. Replaces any existing store in the folder without deleting its files.
        """
        folder = self._folder
        tokenizer_json = Path(tokenizer_path).read_text("utf-8")
        encoder = WorkerSingleton(
            self._spark, lambda: TextEncoder(tokenizer_json, by_word)
        )

        def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            offset = 0
            for entries, ids in _encode_file_contents(
                batches, encoder.get(), end_id, file_tokens
            ):
                name = _write_file(folder, entries, ids)
                yield pa.record_batch(
                    {
                        "task": [partition_id],
                        "file": [name],
                        "offset": [offset],
                        "n_tokens": [len(ids)],
                    }
                )
                offset += len(ids)

        # Use the input partition id as the final tiebreaker, so even identical rows are spread across tasks.
        keyed_docs = docs.select(
            F.col("doc_id").cast("bigint"),
            text_or_empty(),
            document_key()["id"],
            document_key()["digest"],
        ).toDF("doc_id", "text", "id", "digest")
        sorted_docs = (
            keyed_docs.withColumn("origin", F.spark_partition_id())
            .repartitionByRange("id", "digest", "origin")
            .sortWithinPartitions("id", "digest")
        )
        with temporary_stages():
            files = stage(
                sorted_docs.mapInArrow(
                    write_files,
                    "task bigint, file string, offset bigint, n_tokens bigint",
                )
            )
            totals = files.groupBy("task").agg(F.sum("n_tokens").alias("total"))
            task_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
            manifest = files.join(
                totals.withColumn("before", task_offset), "task"
            ).select(
                "file", (F.col("before") + F.col("offset")).alias("start"), "n_tokens"
            )
            publish(manifest, f"{folder}/manifest")

    def manifest(self) -> DataFrame:
        """Return each ``file`` with the position of its first token (``start``) and its ``n_tokens``."""
        path = VersionedFolder(self._spark, f"{self._folder}/manifest").latest_path()
        return self._spark.read.schema(
            "file string, start bigint, n_tokens bigint"
        ).parquet(path)

    def documents(self) -> DataFrame:
        """Return each stored document's ``doc_id``, the position of its first token (``start``) and its ``ids``.

        The ids are packed as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
        """
        folder = self._folder

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for manifest_row in (row for batch in batches for row in batch.to_pylist()):
                with _open_file(folder, manifest_row["file"]) as file:
                    yield from _read_document_batches(file, manifest_row["start"])

        # Set the partition count explicitly: the manifest is so small that Spark would assign all files to one task.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        files = self.manifest().repartitionByRange(num_partitions, "start")
        return files.mapInArrow(read_files, "doc_id bigint, start bigint, ids binary")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each global ``position``. Null and out-of-range positions are dropped."""
        folder = self._folder

        def read_tokens(
            names: pa.Array, starts: pa.Array, token_positions: pa.Array
        ) -> tuple:
            offsets = (token_positions.to_numpy() - starts.to_numpy()).tolist()
            tokens = []
            for rows in group_slices(starts):
                with _open_file(folder, names[rows.start].as_py()) as file:
                    tokens += [file.tokens[offset] for offset in offsets[rows]]
            return token_positions, tokens

        def to_block_id(position: Column) -> Column:
            return F.shiftright(position, _BLOCK_BITS)

        position = F.col("position")
        last = F.col("start") + F.col("n_tokens") - 1
        blocks = self.manifest().withColumn(
            "block",
            F.explode(F.sequence(to_block_id(F.col("start")), to_block_id(last))),
        )
        file_positions = (
            positions.select(position.cast("bigint"))
            .join(
                blocks,
                (to_block_id(position) == F.col("block"))
                & position.between(F.col("start"), last),
            )
            .select("file", "start", "position")
            .sortWithinPartitions("position")
        )
        return map_rows(file_positions, read_tokens, "position bigint, token int")
