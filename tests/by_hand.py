"""Pure-Python reference implementations used to compute expected test results."""

import hashlib
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from hearthroll.schema import REGISTER_COLUMNS
from tests.support import read_rows


def decode(content):
    codec = {b"\xff\xfe": "utf-16-le", b"\xfe\xff": "utf-16-be"}.get(content[:2])
    try:
        return codec and content[2:].decode(codec)
    except UnicodeError:
        return None


def decode_lines(content):
    text = decode(content)
    if text is None:
        return None
    lines = re.split("\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def parse_csv_fields(line):
    fields, state = [[]], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append([])
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        else:
            fields[-1].append(char)
            state = (
                "quoted"
                if state == "quoted" or (state == "closed" and char == '"')
                else "plain"
            )
    return ["".join(chars) or None for chars in fields]


def has_header(lines):
    return bool(lines) and tuple(parse_csv_fields(lines[0])) == REGISTER_COLUMNS


def parse_records(lines):
    """Return each record's parsed fields, keyed by line number."""
    return {
        line_number: parse_csv_fields(line)
        for line_number, line in enumerate(lines[1:], start=2)
        if line.strip(" \t")
    }


def is_empty(fields):
    return not any(text(value) for value in fields)


def text(value):
    return (value or "").strip(" ") or None


def _normalize_number_text(value):
    return re.sub("[ \t\n\v\f\r\xa0]", "", value or "").replace(",", ".")


def number(value):
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        _normalize_number_text(value),
    ):
        return None
    return (
        result
        if math.isfinite(result := float(_normalize_number_text(value)))
        else None
    )


def _null_on_overflow(value, bits):
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def parse_integer(value, bits):
    return (
        None if number(value) is None else _null_on_overflow(int(number(value)), bits)
    )


def identifier(value):
    match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", _normalize_number_text(value))
    return match and _null_on_overflow(int(match[1]), 64)


def year(value):
    return result if (result := parse_integer(value, 32)) in range(1800, 2026) else None


def clean_record(fields):
    parsers = [
        identifier,
        number,
        number,
        year,
        number,
        lambda value: parse_integer(value, 32),
        text,
        text,
        text,
        text,
        lambda value: parse_integer(value, 64),
        text,
    ]
    return {
        name: parser(value)
        for name, parser, value in zip(REGISTER_COLUMNS, parsers, fields, strict=True)
    }


def is_valid(house):
    return house["house_id"] is not None and house["house_id"] >= 0


def read_member_lines(content, member):
    """Read a ZIP member, returning ``(lines, None)`` on success or ``(None, error)`` on failure."""
    if content is None:
        return None, "missing"
    if member.startswith("/") or ".." in member.split("/"):
        return None, "member"
    try:
        lines = decode_lines(zipfile.ZipFile(io.BytesIO(content)).read(member))
    except Exception:
        return None, "member"
    return lines, "encoding" if lines is None else None


@dataclass
class Archive:
    archive_id: int
    release_date: object
    member_name: str
    expected_md5: str
    expected_rows: int
    content: bytes | None
    verdict: str = ""
    record_count: int = 0
    houses: list = field(default_factory=list)

    def judge_alone(self):
        if (
            self.content is not None
            and hashlib.md5(self.content).hexdigest() != self.expected_md5
        ):
            return "checksum"
        lines, error = read_member_lines(self.content, self.member_name)
        if error:
            return error
        records = list(parse_records(lines).values())
        self.record_count = len(records)
        if not has_header(lines):
            return "header"
        if any(len(fields) != 12 for fields in records):
            return "malformed"
        if len(records) != self.expected_rows:
            return "row_count"
        if len(lines) != self.expected_rows + 1:
            return "line_count"
        if any(map(is_empty, records)):
            return "empty_record"
        self.houses = [clean_record(fields) for fields in records]
        return "ok" if all(map(is_valid, self.houses)) else "invalid_id"


def load_validated_archives(data_dir, scope="release_date"):
    content_by_id = {
        row["archive_id"]: row["content"]
        for row in read_rows(data_dir, "house_archives")
    }
    archives = [
        Archive(**row, content=content_by_id.get(row["archive_id"]))
        for row in read_rows(data_dir, "archive_manifest")
    ]
    for archive in archives:
        archive.verdict = archive.judge_alone()
    valid_archives = [archive for archive in archives if archive.verdict == "ok"]
    id_counts = Counter(
        (getattr(archive, scope), house["house_id"])
        for archive in valid_archives
        for house in archive.houses
    )
    for archive in valid_archives:
        if any(
            id_counts[getattr(archive, scope), house["house_id"]] > 1
            for house in archive.houses
        ):
            archive.verdict = "duplicate_id"
    return archives


def get_passing_releases(archives):
    """Group archives by release date, oldest first, excluding releases with any failed archive."""
    failed_dates = {
        archive.release_date for archive in archives if archive.verdict != "ok"
    }
    passing_dates = sorted(
        {archive.release_date for archive in archives} - failed_dates
    )
    return {
        release: [archive for archive in archives if archive.release_date == release]
        for release in passing_dates
    }


def lower_median(values):
    return sorted(values)[(len(values) - 1) // 2] if values else None


def find_connected_components(nodes, edges):
    """Return the connected components as sets of nodes, sorted by their smallest node."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return sorted(components, key=min)
