"""Synthetic register files and archives covering each type of corruption."""

import hashlib
import zipfile
from datetime import date, timedelta

from tests.support import HEADER, parse_utc, encode_utf16, make_zip

MEMBER = "register.csv"
FIRST, SECOND, OVERLAPPING, DAMAGED = (date(2024, month, 1) for month in (3, 6, 9, 12))


def record(house_id, square="100", year="1970", region="Север"):
    address = f"ул. Мира, д. {house_id}"
    return f'{house_id},"55,75",37.61,{year},{square},12.0,{region},Бор,"{address}",,7001.0,"дом ""Заря"""'


def make_csv_text(*lines, end="\n"):
    return end.join([HEADER, *lines]) + end


def make_corrupt_files():
    quoted_header = ",".join(f'"{name}"' for name in HEADER.split(","))
    cases = [
        (encode_utf16(make_csv_text(record(1), record(2))), 2),
        (
            encode_utf16(
                make_csv_text(record(3), record("03"), record(1), end="\r\n"), "be"
            ),
            3,
        ),
        (encode_utf16(make_csv_text(record(4), end="\r").rstrip()), None),
        (encode_utf16(f"{quoted_header}\n{record(5)}\r\n\r\n \t\n{record(6)}\n\n"), 2),
        (
            encode_utf16(
                make_csv_text(
                    "," * 11,
                    '" ","",,,,,,,,,,',
                    "\t" + "," * 11,
                    record("abc"),
                    record(-4),
                )
            ),
            5,
        ),
        (
            encode_utf16(
                make_csv_text(
                    record(7),
                    record(8) + ",extra",
                    "9,short",
                    "\N{NO-BREAK SPACE}",
                    "\x1c\x85",
                    "\N{ZERO WIDTH SPACE}",
                )
            ),
            6,
        ),
        (
            encode_utf16(
                make_csv_text(
                    '10, a "b" ,a""b,\\,null,"\\"," x ",,,,,"open, ""to the end',
                    '11,,,,,,,,,,,"',
                    '12,,,,,,,,,,,""""',
                )
            ),
            3,
        ),
        (encode_utf16(make_csv_text('13,,,,,,,,,,,"broken', 'inside quotes"')), 1),
        (
            encode_utf16(
                make_csv_text(
                    "14,,,,,,😀,a\N{LINE SEPARATOR}b\x0b\x0c\x85,\x00,\N{BYTE ORDER MARK},,"
                    + "я" * 600_000
                )
            ),
            1,
        ),
        (encode_utf16(HEADER), 0),
        (encode_utf16(HEADER.upper() + "\n" + record(15)), 1),
        (
            encode_utf16(
                HEADER.replace("latitude,longitude", "longitude,latitude")
                + "\n"
                + record(16)
            ),
            1,
        ),
        (encode_utf16(HEADER + ",floors\n" + record(17)), 1),
        (encode_utf16(HEADER + ",\n"), 0),
        (encode_utf16(HEADER.removesuffix(",description")), 0),
        (encode_utf16(" " + make_csv_text(record(18))), 1),
        (encode_utf16("\n" + make_csv_text(record(19))), 1),
        (encode_utf16(record(20)), 1),
        (encode_utf16("\N{BYTE ORDER MARK}" + make_csv_text(record(21))), 1),
        (encode_utf16(""), 0),
        (encode_utf16("\n"), 0),
        (b"", 0),
        (b"\xff", 0),
        (make_csv_text(record(22)).encode("utf-8"), 1),
        (make_csv_text(record(23)).encode("utf-16-le"), 1),
        (encode_utf16(make_csv_text(record(24)))[:-1], 1),
        (encode_utf16(make_csv_text(record(25)) + "\ud83d"), 1),
        (encode_utf16(make_csv_text("\udc00" + record(26))), 1),
        (encode_utf16(make_csv_text(*map(record, range(10, 5000)), end="\r\n")), 4990),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": "same.csv",
            "received_at": parse_utc("2024-12-01"),
            "expected_rows": expected_rows,
            "content": content,
        }
        for file_id, (content, expected_rows) in enumerate(cases, start=1)
    ]


class ReleaseBuilder:
    """Builds the archives table and its corresponding manifest."""

    def __init__(self):
        self.archives = []
        self.manifest = []
        self._last_id = 0

    def add(
        self,
        release_date,
        *lines,
        content=None,
        member=MEMBER,
        rows=None,
        md5=None,
        received=True,
    ):
        self._last_id += 1
        content = (
            make_zip({member: encode_utf16(make_csv_text(*lines))})
            if content is None
            else content
        )
        if received:
            received_at = parse_utc("2024-01-01") + timedelta(
                days=self._last_id * 37 % 300
            )
            self.archives.append(
                {
                    "archive_id": self._last_id,
                    "file_name": "a.zip",
                    "received_at": received_at,
                    "content": content,
                }
            )
        if release_date:
            self.manifest.append(
                {
                    "archive_id": self._last_id,
                    "release_date": release_date,
                    "member_name": member,
                    "expected_md5": md5 or hashlib.md5(content).hexdigest(),
                    "expected_rows": len(lines) if rows is None else rows,
                }
            )
        return self

    def tables(self):
        return {"house_archives": self.archives, "archive_manifest": self.manifest}


def make_sample_releases():
    """Build two valid releases, one with a duplicate ID across archives, and one with all remaining defects."""
    builder = ReleaseBuilder()
    add = builder.add
    add(FIRST, record(1, "900"), record(2), record(3))
    add(
        SECOND,
        record(1, "2 661.10", year="1799"),
        record(2, "60"),
        record(4, "—", region=""),
        record(2**53 + 1, "61", "1985"),
    )
    add(
        SECOND,
        rows=1,
        member="export/r.csv",
        content=make_zip(
            {
                MEMBER: b"x",
                "export/r.csv": encode_utf16(make_csv_text(record(5), end="\r"), "be"),
            }
        ),
    )
    add(SECOND)
    add(OVERLAPPING, record(1), record(6))
    add(OVERLAPPING, record("06"))
    add(OVERLAPPING, record(2, ""), record(7))

    valid_csv = encode_utf16(make_csv_text(record(8)))
    uncompressed_zip = make_zip({MEMBER: valid_csv}, zipfile.ZIP_STORED)
    add(DAMAGED, record(7, "777"), record(9))
    add(DAMAGED, record(8), received=False)
    add(DAMAGED, record(8), md5="0" * 32)
    add(DAMAGED, rows=1, content=b"not a ZIP")
    add(DAMAGED, rows=1, content=b"")
    add(DAMAGED, rows=1, content=uncompressed_zip[:-30])
    add(DAMAGED, rows=1, content=uncompressed_zip.replace(valid_csv[:2], b"??", 1))
    add(DAMAGED, rows=1, content=make_zip({MEMBER.upper(): valid_csv}))
    add(DAMAGED, record(8), member="../register.csv")
    add(DAMAGED, record(8), member="/register.csv")
    add(DAMAGED, record(10), member="a..b/..register.csv")
    add(DAMAGED, rows=1, content=make_zip({MEMBER: make_csv_text(record(8)).encode()}))
    add(DAMAGED, rows=0, content=make_zip({MEMBER: b""}))
    add(DAMAGED, rows=0, content=make_zip({MEMBER: encode_utf16("")}))
    add(
        DAMAGED,
        rows=1,
        content=make_zip({MEMBER: encode_utf16(make_csv_text(record(8)).upper())}),
    )
    add(DAMAGED, record(9), "1,2,3")
    add(DAMAGED, record(9), rows=2**63 - 1)
    add(DAMAGED, record(9), "", rows=1)
    add(DAMAGED, record(9), "," * 11)
    add(DAMAGED, record(9), record(-1))
    add(DAMAGED, record(11), record("11.0"))
    add(None, record(12))
    return builder.tables()
