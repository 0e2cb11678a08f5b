"""Write an uncompressed UTF-8 copy of each archive member. Runs on executors."""

import hashlib
import io
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

from hearthroll.schema import REGISTER_COLUMNS
from hearthroll.sources.decoding import text_blocks, decode_and_verify_blocks
from hearthroll.storage.task_files import TaskFolder

COPY_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "status": pa.string(),
        "copy_path": pa.string(),
        "utf8_bytes": pa.int64(),
        "utf8_md5": pa.string(),
        "record_count": pa.int64(),
    }
)

# Column names may be quoted, and an unclosed quote is terminated by the end of the line.
_HEADER_PATTERN = re.compile(
    ",".join(rf'(?:{name}|"{name}(?:"|(?![^\r\n])))' for name in REGISTER_COLUMNS)
    + r"(?![^\r\n])"
)
_NON_BLANK_LINE_PATTERN = re.compile(r"[^ \t\r\n][^\r\n]*")


def _get_copy_stats(folder: TaskFolder, path: str) -> dict[str, object]:
    """Return a copy's size, checksum and record count. Corruption changes the checksum instead of raising."""
    digest = hashlib.md5()
    size = 0
    non_blank_lines = 0
    with io.TextIOWrapper(folder.open(path), "latin-1", newline="") as stream:
        for text in text_blocks(stream):
            digest.update(text.encode("latin-1"))
            size += len(text)
            non_blank_lines += len(_NON_BLANK_LINE_PATTERN.findall(text))
    return {
        "copy_path": path,
        "utf8_bytes": size,
        "utf8_md5": digest.hexdigest(),
        "record_count": non_blank_lines - 1,
    }


def _refresh_copy(
    folder: TaskFolder, path: str, content: bytes, member: str
) -> dict[str, object]:
    fault, blocks = decode_and_verify_blocks(content, member, newline="")
    if fault or not _HEADER_PATTERN.match(next(iter(blocks), "")):
        return {"status": fault or "header"}
    if folder.has(path):
        expected_digest = hashlib.md5()
        for text in blocks:
            expected_digest.update(text.encode())
        if (existing_stats := _get_copy_stats(folder, path))[
            "utf8_md5"
        ] == expected_digest.hexdigest():
            return {"status": "copied", **existing_stats}
    folder.write(path, map(str.encode, blocks))
    return {"status": "copied", **_get_copy_stats(folder, path)}


def copy_batches(
    batches: Iterable[pa.RecordBatch], output_dir: str
) -> Iterator[pa.RecordBatch]:
    """Create or refresh each archive's working copy, emitting one ``COPY_SCHEMA`` row per archive."""
    folder = TaskFolder(output_dir)
    for batch in batches:
        results = []
        for archive, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            path = f"{archive['release_date']}/{archive['archive_id']}.csv"
            data = content.as_py()
            checksum_matches = hashlib.md5(data).hexdigest() == archive["expected_md5"]
            result = (
                _refresh_copy(folder, path, data, archive["member_name"])
                if checksum_matches
                else {"status": "checksum"}
            )
            results.append({"archive_id": archive["archive_id"], **result})
        yield pa.RecordBatch.from_pylist(results, COPY_SCHEMA)


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
