import hashlib
import re
from functools import partial
from itertools import product, zip_longest

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthroll.errors import DataQualityError
from hearthroll.functions.csv_fields import split_fields
from hearthroll.plans.intake import files
from hearthroll.schema import REGISTER_COLUMNS
from hearthroll.sources import decoding
from hearthroll.sources.decoding import (
    iter_file_blocks,
    first_line,
    text_blocks,
    decode_and_verify_blocks,
)
from hearthroll.sources.files import (
    read_register_files,
    read_unpacked_lines,
    scan_csv,
    write_utf8_csv,
)
from hearthroll.storage.versions import VersionedFolder
from tests import by_hand
from tests.deliveries import MEMBER, record, make_csv_text
from tests.support import (
    HEADER,
    assert_same_rows,
    configured,
    latest,
    get_physical_plan,
    read_rows,
    to_tuples,
    encode_utf16,
    make_zip,
)


@pytest.fixture(scope="session")
def delivered(data_dir):
    return [
        {**row, "lines": by_hand.decode_lines(row["content"])}
        for row in read_rows(data_dir, "house_files")
    ]


def test_transcoding_is_lossless(spark, data_dir, delivered, tmp_path):
    texts = {file["file_id"]: by_hand.decode(file["content"]) for file in delivered}
    utf8_by_file_id = {
        file_id: None if text is None else text.encode()
        for file_id, text in texts.items()
    }
    expected = []
    for file in delivered:
        utf8_bytes = utf8_by_file_id[file["file_id"]]
        size_and_checksum = (
            (None, None)
            if utf8_bytes is None
            else (len(utf8_bytes), hashlib.md5(utf8_bytes).hexdigest())
        )
        expected.append(
            (
                file["file_id"],
                utf8_bytes is not None,
                len(file["content"]),
                *size_and_checksum,
            )
        )
    assert_same_rows(files.csv_transcode(spark, data_dir, str(tmp_path)), expected)
    assert (
        dict(
            latest(spark, tmp_path / "utf8_files")
            .select("file_id", "content")
            .collect()
        )
        == utf8_by_file_id
    )


def test_split_fields_matches_reference_parser_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('",a ', repeat=length)
    ]
    split_df = spark.createDataFrame(pa.table({"line": lines})).withColumn(
        "fields", split_fields(F.col("line"))
    )
    for line, actual in to_tuples(split_df):
        expected = by_hand.parse_csv_fields(line)
        assert len(actual) == len(expected), line
        # Skip the value comparison when text follows a closing quote, which the format leaves undefined.
        if re.fullmatch(r'(,("([^"]|"")*+"?|(?!")[^,]*))+', f",{line}"):
            assert actual == expected, line


def test_split_fields_handles_many_quotes_and_commas_without_regex_overflow(spark):
    lines_df = spark.createDataFrame(
        [('"' + 'a""' * 100_000 + '"' + "," * 100_000,)], "line string"
    )
    assert (
        lines_df.select(split_fields(F.col("line"))).first()[0]
        == ['a"' * 100_000] + [None] * 100_000
    )


def test_header_audit(spark, data_dir, delivered):
    def compute_expected_audit(lines):
        if lines is None:
            return "encoding", None, None
        names = (
            [name or "" for name in by_hand.parse_csv_fields(lines[0])]
            if lines and lines[0]
            else []
        )
        expected_names = list(REGISTER_COLUMNS)
        verdicts = {
            "ok": names == expected_names,
            "case": [name.lower() for name in names] == expected_names,
            "order": sorted(names) == sorted(expected_names),
        }
        mismatch_positions = (
            position
            for position, (name, expected_name) in enumerate(
                zip_longest(names, expected_names), start=1
            )
            if name != expected_name
        )
        return (
            next(filter(verdicts.get, verdicts), "other"),
            len(names),
            next(mismatch_positions, None),
        )

    assert_same_rows(
        files.header_audit(spark, data_dir),
        [
            (file["file_id"], *compute_expected_audit(file["lines"]))
            for file in delivered
        ],
    )


def test_line_audit(spark, data_dir, delivered):
    def compute_expected_audit(lines, expected_rows):
        if lines is None:
            return None, None, False
        blank_count = sum(line == "" or line.isspace() for line in lines)
        return (
            len(lines),
            blank_count,
            len(lines) - 1 == expected_rows and blank_count == 0,
        )

    expected = [
        (file["file_id"], *compute_expected_audit(file["lines"], file["expected_rows"]))
        for file in delivered
    ]
    assert_same_rows(files.line_audit(spark, data_dir), expected)


def test_record_count_audit(spark, data_dir, delivered):
    def compute_expected_audit(lines, expected_rows):
        if lines is None:
            return expected_rows, None, None, None, False
        records = by_hand.parse_records(lines).values()
        malformed_count = sum(len(fields) != 12 for fields in records)
        empty_count = sum(
            len(fields) == 12 and by_hand.is_empty(fields) for fields in records
        )
        return (
            expected_rows,
            len(records),
            malformed_count,
            empty_count,
            (len(records), malformed_count, empty_count) == (expected_rows, 0, 0),
        )

    expected = [
        (file["file_id"], *compute_expected_audit(file["lines"], file["expected_rows"]))
        for file in delivered
    ]
    assert_same_rows(files.record_count_audit(spark, data_dir), expected)


def test_strict_scan_rejects_invalid_files_entirely(
    spark, data_dir, delivered, tmp_path
):
    expected, rejection_reasons = [], {}
    for file in delivered:
        records = by_hand.parse_records(file["lines"] or []).values()
        if not by_hand.has_header(file["lines"]):
            rejection_reasons[file["file_id"]] = (
                "encoding" if file["lines"] is None else "header"
            )
        elif any(len(fields) != 12 for fields in records):
            rejection_reasons[file["file_id"]] = "malformed"
        else:
            expected += [(file["file_id"], *fields) for fields in records]

    scanned_df = files.csv_strict_scan(spark, data_dir, str(tmp_path))
    assert scanned_df.count() == len(expected)
    assert_same_rows(scanned_df, expected)
    assert (
        dict(
            latest(spark, tmp_path / "refused_files")
            .select("file_id", "reason")
            .collect()
        )
        == rejection_reasons
    )


def _check_quarantine(spark, data_dir, output_dir):
    outcomes = []
    accepted = []
    quarantined = []
    seen_ids = set()
    for file in sorted(
        read_rows(data_dir, "house_files"), key=lambda file: file["file_id"]
    ):
        file_id = file["file_id"]
        lines = by_hand.decode_lines(file["content"])
        if not by_hand.has_header(lines):
            outcomes.append(
                (file_id, 0, "encoding" if lines is None else "header", None)
            )
            quarantined.append((file_id, 0, lines[0] if lines else None))
            continue
        for line_no, fields in by_hand.parse_records(lines).items():
            house_id = None
            if len(fields) != 12:
                outcome = "malformed"
            elif by_hand.is_empty(fields):
                outcome = "empty_record"
            elif not by_hand.is_valid(house := by_hand.clean_record(fields)):
                outcome = "invalid_id"
            else:
                house_id = house["house_id"]
                outcome = "duplicate_id" if house_id in seen_ids else "accepted"
                seen_ids.add(house_id)
            outcomes.append((file_id, line_no, outcome, house_id))
            if outcome == "accepted":
                accepted.append((file_id, file["file_name"], line_no, *house.values()))
            else:
                quarantined.append((file_id, line_no, lines[line_no - 1]))

    assert_same_rows(
        files.csv_quarantine_ingest(spark, data_dir, str(output_dir)), outcomes
    )
    assert_same_rows(latest(spark, output_dir / "accepted"), accepted)
    assert_same_rows(
        latest(spark, output_dir / "quarantine").select("file_id", "line_no", "line"),
        quarantined,
    )


def test_quarantine_accounts_for_every_record(spark, data_dir, tmp_path):
    _check_quarantine(spark, data_dir, tmp_path)


def test_quarantine_without_broadcast_joins(spark, awkward_dir, as_if_large, tmp_path):
    _check_quarantine(spark, awkward_dir, tmp_path)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("а😀 \r\n\x85", max_size=30),
    st.sampled_from(["le", "be"]),
    st.integers(1, 8),
)
def test_decoded_lines_are_independent_of_block_size(text, byte_order, block_chars):
    content = encode_utf16(text, byte_order)
    splitter = partial(text_blocks, block_chars=block_chars)
    blocks = [
        block
        for block in iter_file_blocks(content, None, splitter)
        if block.text is not None
    ]
    numbered_lines = [
        pair
        for block in blocks
        for pair in enumerate(block.text.split("\n"), start=block.first_line_no)
    ]
    assert numbered_lines == list(enumerate(by_hand.decode_lines(content), start=1))


@pytest.mark.parametrize(
    "compression", [0, 8, 12, 14], ids=["stored", "deflate", "bzip2", "lzma"]
)
def test_corrupt_archive_does_not_raise(compression):
    archive = make_zip({MEMBER: encode_utf16(make_csv_text(record(1)))}, compression)
    for offset in range(len(archive)):
        for corrupt_archive in (
            archive[:offset],
            *(
                archive[:offset] + byte + archive[offset + 1 :]
                for byte in (b"\x00", b"\x01", b"\xff")
            ),
        ):
            assert (
                decode_and_verify_blocks(corrupt_archive, MEMBER)[0]
                == by_hand.read_member_lines(corrupt_archive, MEMBER)[1]
            )


def test_audits_files_read_from_directory(spark, tmp_path):
    (tmp_path / "sound.csv").write_bytes(
        encode_utf16(make_csv_text(record(1), record(2)))
    )
    (tmp_path / "gap.csv").write_bytes(encode_utf16(make_csv_text(record(1), "")))
    (tmp_path / "empty + 100%.csv").touch()
    files_df = read_register_files(spark, str(tmp_path), expected_rows=2)
    audit_df = (
        files.audit_line_counts(files_df)
        .join(files_df, "file_id")
        .select("file_name", "passed")
    )
    assert dict(audit_df.collect()) == {
        "sound.csv": True,
        "gap.csv": False,
        "empty + 100%.csv": False,
    }


def test_multi_block_member_is_decompressed_once_and_late_error_yields_no_text(
    monkeypatch,
):
    text = "".join(f"дом {i}\n" for i in range(500))
    splitter = partial(text_blocks, block_chars=20)
    opened_members, original_open = [], decoding._open
    monkeypatch.setattr(
        decoding,
        "_open",
        lambda content, name: opened_members.append(name)
        or original_open(content, name),
    )
    assert (
        "".join(
            f"{block.text}\n"
            for block in iter_file_blocks(
                make_zip({MEMBER: encode_utf16(text)}), MEMBER, splitter
            )
        )
        == text
    )
    assert opened_members == [MEMBER]
    assert list(
        iter_file_blocks(
            make_zip({MEMBER: encode_utf16(text * 9 + "\ud83d")}), MEMBER, splitter
        )
    ) == [("encoding", 0, None)]


def test_header_only_read_validates_encoding_of_entire_file():
    text = make_csv_text(*map(record, range(5_000)))
    assert list(iter_file_blocks(encode_utf16(text), None, first_line)) == [
        (None, 1, HEADER)
    ]
    assert list(iter_file_blocks(encode_utf16(text)[:-1], None, first_line)) == [
        ("encoding", 0, None)
    ]


@pytest.mark.parametrize("ending", ["\r", "", "\r\n\r", "\n\r\n"])
def test_file_with_cr_line_endings_is_split_across_partitions(spark, tmp_path, ending):
    content = encode_utf16(
        make_csv_text(*map(record, range(500)), end="\r") + "a\r\nb\n\rc" + ending
    )
    (tmp_path / "old style.csv").write_bytes(content)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10001"}):
        lines, partition_ids = zip(
            *to_tuples(
                read_unpacked_lines(spark, str(tmp_path)).select(
                    "line", F.spark_partition_id()
                )
            )
        )
    assert sorted(lines) == sorted(by_hand.decode_lines(content))
    assert len(set(partition_ids)) > 4 or ending.endswith("\n")


@pytest.mark.parametrize(
    ("order", "line_end"), [("le", "\n"), ("le", "\r\n"), ("be", "\n"), ("be", "\r")]
)
def test_large_file_is_read_in_parallel_and_rewritten_as_utf8(
    spark, tmp_path, order, line_end
):
    lines = [record(house_id, region=" Север ") for house_id in range(3000)]
    (tmp_path / "large.csv").write_bytes(
        encode_utf16(make_csv_text(*lines, end=line_end), order)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "65537"}):
        raw_df = scan_csv(
            spark, str(tmp_path / "large.csv"), f"UTF-16{order.upper()}", line_end
        )
    expected = [tuple(by_hand.parse_csv_fields(line)) for line in lines]
    assert len(raw_df.inputFiles()) > 4
    assert_same_rows(raw_df, expected)

    write_utf8_csv(raw_df, str(tmp_path / "copy"))
    assert_same_rows(
        scan_csv(
            spark, VersionedFolder(spark, str(tmp_path / "copy")).latest_path(), "UTF-8"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("check", "content"),
    [
        ("malformed", encode_utf16(make_csv_text(record(1), "2,short"))),
        ("malformed", encode_utf16(make_csv_text(record(1) + ",long"))),
        (
            "header",
            encode_utf16(
                make_csv_text(record(1)).replace(
                    "latitude,longitude", "longitude,latitude"
                )
            ),
        ),
        (
            "header",
            encode_utf16(make_csv_text(record(1)).replace(HEADER, HEADER + ",floors")),
        ),
        ("header", encode_utf16(make_csv_text(record(1)).upper())),
        ("header", b""),
    ],
    ids=["short", "long", "swapped", "extended", "upper case", "empty"],
)
def test_scan_csv_fails_on_invalid_file_for_count_only_query(
    spark, tmp_path, check, content
):
    (tmp_path / "sound.csv").write_bytes(encode_utf16(make_csv_text(record(1))))
    (tmp_path / "flawed.csv").write_bytes(content)
    with pytest.raises(DataQualityError) as exc_info:
        scan_csv(spark, str(tmp_path)).count()
    assert exc_info.value.failures == {check: 1}


def test_scan_csv_fails_on_lone_surrogate(spark, tmp_path):
    (tmp_path / "flawed.csv").write_bytes(
        encode_utf16(make_csv_text(record(1, region="\ud83dСевер")))
    )
    with pytest.raises(Exception, match="MALFORMED_CHARACTER_CODING"):
        scan_csv(spark, str(tmp_path))


def test_transcoding_is_strict_and_uses_no_python_udfs(spark):
    # Synthetic valid and invalid UTF-16 code unit sequences.
    code_units = [
        "",
        "д",
        "\x00",
        "\r",
        "\n",
        "\x85",
        "\xd8",
        "\ud83d",
        "\ude00",
        "\ufeff",
        "\ufffe",
        "\ufffd",
        "\uffff",
    ]
    texts = [*map("".join, product(code_units, repeat=3)), "дом 😀\r\n" * 200_000]
    contents = [
        encode_utf16(text, byte_order) + suffix
        for text in texts
        for byte_order in ("le", "be")
        for suffix in (b"", b"\n")
    ]
    contents += [b"", b"\xff", b"a\x00", b"\xef\xbb\xbfa"]

    def compute_expected_utf8(content):
        try:
            return (
                content.decode("utf-16").encode()
                if content[:2] in (b"\xff\xfe", b"\xfe\xff")
                else None
            )
        except UnicodeError:
            return None

    transcoded_df = files.transcode_to_utf8(
        spark.createDataFrame(
            list(enumerate(contents)), "file_id bigint, content binary"
        )
    )
    assert_same_rows(
        transcoded_df,
        [
            (index, compute_expected_utf8(content), len(content))
            for index, content in enumerate(contents)
        ],
    )
    assert "EvalPython" not in get_physical_plan(transcoded_df)
