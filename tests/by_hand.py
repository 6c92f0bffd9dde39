"""Unoptimized pure-Python reference implementations of the parsers and cleaning rules, used to verify the Spark code."""

import csv
import io
import json
import re
import zipfile

import regex

from placesieve import schemas
from tests.support import read_table

WHITESPACE_CHARS = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
ENTITY_PATTERNS = {
    "URL": rf"(?:[hH][tT][tT][pP][sS]?://|[wW]{{3}}\.[a-zA-Z0-9])[^{WHITESPACE_CHARS}]*",
    "MENTION": r"@[A-Za-z0-9_]+",
    "HASHTAG": r"#[\p{L}\p{M}\p{N}_]+",
    "EMOJI": r"[\U00002600-\U000027BF\U0001F000-\U0001FAFF][\U0000FE0F\U0000200D]*",
    "SMILEY": rf"[:;=]-?(?:[()]+|[DPpOo/](?:[{WHITESPACE_CHARS}]|\Z))",
    "RESERVED": rf"(?:^|[{WHITESPACE_CHARS}])(?:(?:RT|FAV)(?:[{WHITESPACE_CHARS}:]+|\Z))+",
}


def clean(text: str | None) -> str | None:
    """Strip entities, replace any that remain with placeholders, then normalize punctuation, whitespace and case."""
    if text is None:
        return None
    for pattern in ENTITY_PATTERNS.values():
        text = regex.sub(pattern, " ", text)
    for name, pattern in ENTITY_PATTERNS.items():
        text = regex.sub(pattern, f" ${name}$ ", text)
    return " ".join(text.translate(str.maketrans(".,!?:;=*-", " " * 9)).split()).lower()


def parse_id(value: object) -> int | None:
    is_numeric = type(value) in (int, str) and re.fullmatch("[0-9]+", str(value))
    return int(value) if is_numeric and int(value) < 2**63 else None


def _parse_location(value: object) -> dict | None:
    if not isinstance(value, dict):
        return None
    return {
        name: value[name] if isinstance(value.get(name), str) else None
        for name in schemas.LOCATION.names
    }


def parse_post(line: str) -> dict | None:
    try:
        record = json.loads(line)
    except ValueError:
        return None
    if not isinstance(record, dict) or parse_id(record.get("tweet_id")) is None:
        return None
    locations = record.get("tweet_locations")
    return {
        "tweet_id": parse_id(record["tweet_id"]),
        "user_location": _parse_location(record.get("user_location"))
        or _parse_location({}),
        "tweet_locations": (
            [_parse_location(location) for location in locations]
            if isinstance(locations, list)
            else None
        ),
    }


def unpack_archives(data_dir: str) -> list[dict]:
    """Return the archives sorted by ID, each with its ``status`` and the ``content`` and ``lines`` of its JSON file."""
    archives = sorted(
        read_table(data_dir, "post_archives"), key=lambda archive: archive["archive_id"]
    )
    for archive in archives:
        try:
            content = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])).read(
                archive["file_name"] + ".json"
            )
            status = "ok" if content else "empty"
        except (zipfile.BadZipFile, KeyError) as error:
            content, status = None, (
                "no_member" if isinstance(error, KeyError) else "unreadable"
            )
        lines = [
            line.decode().removesuffix("\n").removesuffix("\r")
            for line in io.BytesIO(content or b"")
        ]
        archive.update(status=status, content=content, lines=lines)
    return archives


def read_archived_posts(data_dir: str) -> list[dict]:
    return [
        {
            "archive_id": archive["archive_id"],
            "line_no": line_no,
            "file_name": archive["file_name"],
        }
        | post
        for archive in unpack_archives(data_dir)
        for line_no, line in enumerate(archive["lines"], start=1)
        if (post := parse_post(line))
    ]


def _parse_complete_records(csv_text: str) -> list[list[str]]:
    records = []
    try:
        records.extend(csv.reader(io.StringIO(csv_text, newline=""), strict=True))
    except csv.Error as error:
        assert "unexpected end of data" in str(error)
    return records


def read_merged_records(data_dir: str) -> list[tuple]:
    """Return (file ID, batch, post ID, author flag, mention flag, text) for each valid record in the merged CSVs."""
    rows = []
    for file in read_table(data_dir, "merged_files"):
        header, *records = _parse_complete_records(file["csv_text"])
        for fields in records:
            record = dict(zip(header, fields))
            if (
                len(fields) == len(header)
                and (tweet_id := parse_id(record["tweet_id"])) is not None
            ):
                raw_flags = record.get("is_user_india_based"), record.get(
                    "is_tweet_locations_inc_india"
                )
                flags = [{"0": 0, "1": 1}.get(value) for value in raw_flags]
                rows.append(
                    (
                        file["file_id"],
                        file["file_name"],
                        tweet_id,
                        *flags,
                        record.get("full_text") or None,
                    )
                )
    return rows
