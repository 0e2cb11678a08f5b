"""ZIP extraction and strict UTF-16 decoding, which Spark has no built-in functions for.

This runs on executors and returns text blocks, which Spark then parses into lines, fields and values.
Each file is decompressed and decoded once. Its blocks are buffered until the whole file has been validated.
"""

import codecs
import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import islice
from typing import BinaryIO, NamedTuple, TextIO

import pyarrow as pa
from pyspark import cloudpickle

BLOCK_CHARS = 256 * 1024
_BATCH_CHARS = 2 * BLOCK_CHARS
_READ_BYTES = 1024 * 1024
_MAX_UNCOMPRESSED_BLOCKS = 4

_BYTE_ORDER_MARKS = {codecs.BOM_UTF16_LE: "utf-16-le", codecs.BOM_UTF16_BE: "utf-16-be"}
_PATH_TRAVERSAL_PATTERN = re.compile(
    r"\A(?:[A-Za-z]:)?[/\\]|(?:\A|[/\\])\.\.(?:[/\\]|\Z)"
)
# All exceptions that ``zipfile`` raises for a corrupt, encrypted or missing member.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Block(NamedTuple):
    """Complete lines joined by LF. A file with no lines is represented by one block at line 0 with null text."""

    fault: str | None
    first_line_no: int
    text: str | None


BLOCK_SCHEMA = pa.schema(
    [("fault", pa.string()), ("first_line_no", pa.int64()), ("text", pa.string())]
)


def _open(content: bytes, member: str | None) -> BinaryIO:
    stream = io.BytesIO(content)
    return stream if member is None else zipfile.ZipFile(stream).open(member)


class BlockBuffer:
    """In-memory text blocks. All but the first few are compressed, keeping memory use close to the ZIP size."""

    def __init__(self, texts: Iterable[str] = ()) -> None:
        texts = iter(texts)
        self._plain = list(islice(texts, _MAX_UNCOMPRESSED_BLOCKS))
        self._packed = [
            (pa.compress(data, "zstd", asbytes=True), len(data))
            for data in map(str.encode, texts)
        ]

    def __iter__(self) -> Iterator[str]:
        yield from self._plain
        for data, size in self._packed:
            yield pa.decompress(data, size, "zstd", asbytes=True).decode()


def text_blocks(stream: TextIO, block_chars: int = BLOCK_CHARS) -> Iterator[str]:
    """Yield the stream's text in blocks that end on line boundaries."""
    while text := stream.read(block_chars) + stream.readline():
        yield text


def first_line(stream: TextIO) -> Iterator[str]:
    """Yield only the first line, then consume the rest of the stream to detect errors."""
    yield from filter(None, [stream.readline()])
    while stream.read(BLOCK_CHARS):
        pass


BlockSplitter = Callable[[TextIO], Iterator[str]]


def decode_and_verify_blocks(
    content: bytes,
    member: str | None,
    cut: BlockSplitter = text_blocks,
    newline: str | None = None,
) -> tuple[str | None, BlockBuffer]:
    """Decode a file into ``(fault, blocks)``, with no blocks on failure. ``newline`` behaves as in ``open``.

    The fault is ``member`` if the file cannot be extracted from the ZIP, and ``encoding`` if it is not UTF-16.
    """
    if member is not None and _PATH_TRAVERSAL_PATTERN.search(member):
        return "member", BlockBuffer()
    try:
        with _open(content, member) as stream:
            if encoding := _BYTE_ORDER_MARKS.get(stream.read(2)):
                text_stream = io.TextIOWrapper(stream, encoding, newline=newline)
                with suppress(UnicodeError):
                    return None, BlockBuffer(cut(text_stream))
            # Read to EOF to trigger the member's CRC check: corruption takes precedence over an encoding error.
            while stream.read(_READ_BYTES):
                pass
    except _ZIP_ERRORS:
        return "member", BlockBuffer()
    return "encoding", BlockBuffer()


def iter_file_blocks(
    content: bytes, member: str | None, cut: BlockSplitter = text_blocks
) -> Iterator[Block]:
    """Yield a file's blocks, or one placeholder block if it is empty or unreadable."""
    fault, texts = decode_and_verify_blocks(content, member, cut)
    line_no = 1
    for text in texts:
        yield Block(None, line_no, text.removesuffix("\n"))
        line_no += text.count("\n", 0, -1) + 1
    if line_no == 1:
        yield Block(fault, 0, None)


def _build_record_batch(
    metadata: pa.RecordBatch, indexed_blocks: list[tuple[int, Block]]
) -> pa.RecordBatch:
    row_indices, blocks = zip(*indexed_blocks)
    batch = metadata.take(pa.array(row_indices))
    for field, column in zip(BLOCK_SCHEMA, zip(*blocks)):
        batch = batch.append_column(field, pa.array(column, field.type))
    return batch


def decode_batches(
    batches: Iterable[pa.RecordBatch], cut: BlockSplitter = text_blocks
) -> Iterator[pa.RecordBatch]:
    """Decode rows of ``content``, ``member`` and ``fault`` into blocks, copying other columns to each block.

    Rows that already have a fault are passed through without decoding.
    """
    for batch in batches:
        metadata = batch.drop_columns(["content", "member", "fault"])
        pending, pending_chars = [], 0
        for row_index, (member, fault) in enumerate(
            zip(batch["member"].to_pylist(), batch["fault"].to_pylist())
        ):
            for block in (
                [Block(fault, 0, None)]
                if fault
                else iter_file_blocks(batch["content"][row_index].as_py(), member, cut)
            ):
                pending.append((row_index, block))
                pending_chars += len(block.text or "")
                if pending_chars >= _BATCH_CHARS:
                    yield _build_record_batch(metadata, pending)
                    pending, pending_chars = [], 0
        if pending:
            yield _build_record_batch(metadata, pending)


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
