"""Generates a small dataset of edge cases: nulls, ties, hot keys, cycles and corrupt files.

All data is synthetic, including the corrupt lines and archives.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from placesieve.functions.dates import UPDATE_BATCH
from tests.support import write_tables, make_zip_archive

BATCHES = [
    *(
        f"en_geo_2020-{day}"
        for day in ("01-31", "02-29", "03-02", "03-08", "03-09", "04-01", "02-30")
    ),
    UPDATE_BATCH,
    "odd name: 100% a+b=c",
]
COUNTRY_CODES = ["in"] * 7 + ["us", "us", "gb", "IN", "in ", "in\n", "", None]
PLACE_NAMES = [
    "Alda",
    "Alda",
    "Alda",
    "Bore",
    "alda",
    "Ünter, O'Berg",
    "𝒵",
    "\uffef",
    "",
    None,
]
WORDS = [
    "stay",
    "stay",
    "home",
    "Home",
    "day-2",
    "NA",
    'say "hi"',
    "a\\b",
    "don't",
    "ÉTÉ",
    "घर",
    "…",
]
SPECIAL_CHARS = ["\\", '"', "&amp;", "!"]
ENTITY_TOKENS = [
    "RT",
    "FAV:",
    "@desk",
    "#Tag",
    "#tag",
    "#घर",
    "#b_2",
    "😷\ufe0f",
    ":D",
    ":-)",
    ";P",
    "=/",
]
URLS = [
    "www.Site.test.",
    "https://WWW.a.test/x#y@z",
    "http://b-c.test:80",
    "http://",
    "HTTP://www.www.d.test",
]
SEPARATORS = [" "] * 8 + [
    "",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\u2028",
    "\x1f",
    "\u3000",
    ", ",
]
FIRST_ID = 1_220_000_000_000_000_001


def _random_post_id(rng: random.Random) -> int:
    if rng.random() < 0.2:
        return FIRST_ID
    return rng.choice([FIRST_ID + rng.randrange(400), 2**63 - 1 - rng.randrange(60)])


def _random_author_id(rng: random.Random) -> int | None:
    return rng.choice([7, 7, 7, None, *(rng.randrange(1, 60) for _ in range(5))])


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice(
        [
            datetime(2020, 2, 1),
            datetime(2020, 3, 8),
            datetime(2020, 3, 29),
            datetime(2020, 4, 21),
        ]
    )
    offset = timedelta(days=rng.choice([0, 0, 0, 3, 7]), minutes=30 * rng.randrange(7))
    return day + offset + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))


def _random_location(rng: random.Random) -> dict | None:
    location = {"country_code": rng.choice(COUNTRY_CODES)} | {
        field: rng.choice(PLACE_NAMES) for field in ("state", "county", "city")
    }
    return rng.choice([location] * 6 + [None, dict.fromkeys(location)])


def _text(rng: random.Random) -> str | None:
    tokens = rng.choices(
        WORDS + SPECIAL_CHARS + ENTITY_TOKENS + URLS, k=rng.choice([0, 1, 2, 6, 12, 12])
    )
    return (
        None
        if rng.random() < 0.15
        else "".join(token + rng.choice(SEPARATORS) for token in tokens)
    )


def _random_post(rng: random.Random) -> dict:
    return {
        "tweet_id": _random_post_id(rng),
        "created_at": None if rng.random() < 0.05 else _random_timestamp(rng),
        "user_id": _random_author_id(rng),
        "geo_source": rng.choice(
            ["coordinates", "place", "user_location", "tweet_text", "Place", None]
        ),
        **{name: _random_location(rng) for name in ("user_location", "geo", "place")},
        "tweet_locations": (
            None
            if rng.random() < 0.05
            else [_random_location(rng) for _ in range(rng.randrange(6))]
        ),
    }


def _random_payload(rng: random.Random) -> dict:
    return {
        "id": _random_post_id(rng),
        "file_name": rng.choice([*BATCHES[1:], "fetched_only"]),
        "fetched_at": _random_timestamp(rng),
        "created_at": rng.choice(
            [None, _random_timestamp(rng), _random_timestamp(rng)]
        ),
        "user_id": _random_author_id(rng),
        "full_text": _text(rng),
        "lang": rng.choice(["en", "", None]),
        "retweeted_status_id": rng.choice([None, _random_post_id(rng)]),
        "retweeted_user_id": rng.choice(
            [None, None, None, _random_author_id(rng), rng.randrange(100, 140)]
        ),
        "in_reply_to_status_id": rng.choice(
            [None, 5, *(_random_post_id(rng) for _ in range(8))]
        ),
        "in_reply_to_user_id": rng.choice([None, _random_author_id(rng)]),
        "retweet_count": rng.randrange(9),
    }


def _serialize_with_corruption(rng: random.Random, record: dict, id_key: str) -> str:
    """Serialize a record as a JSON line, randomly injecting wrong types, invalid IDs and malformed syntax."""
    timestamp = (record["created_at"] or datetime(2020, 2, 1)).strftime(
        f"%a %b %d %H:%M:%S {rng.choice('+-')}0530 %Y"
    )
    record = record | {
        "created_at": rng.choice(
            [timestamp] * 4 + ["unknown", "Sun Feb 30 00:00:00 +0000 2020", 5]
        )
    }
    invalid_ids = [None, "", "1e3", -4, 4.0, 2**63, " 4", True, [4]]
    record[id_key] = rng.choice(
        [record[id_key], str(record[id_key])] * 40 + invalid_ids
    )
    mistyped_value = rng.choice([3, "text", [1], {"country_code": 3}, False])
    record[rng.choice(["lang", "geo", "user_id", "user", "néw"])] = mistyped_value
    line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    edge_case_lines = [
        f" {line}\t",
        line[:40],
        line + line,
        f"{line} x",
        f"[{line}]",
        "",
        " \t",
        "null",
        "{}",
    ]
    return rng.choice([line] * 60 + edge_case_lines)


def _random_post_line(rng: random.Random) -> str:
    return _serialize_with_corruption(rng, _random_post(rng), "tweet_id")


def _random_payload_line(rng: random.Random) -> str:
    row = _random_payload(rng)
    nested_fields = {
        "user": {"id": row["user_id"]},
        "retweeted_status": {"id": row["retweeted_status_id"], "full_text": "x"},
    }
    return _serialize_with_corruption(
        rng,
        {name: row[name] for name in ("id", "created_at", "full_text", "lang")}
        | nested_fields,
        "id",
    )


def _random_archives(rng: random.Random) -> list[dict]:
    archives = []
    for batch in BATCHES * 2:
        text = rng.choice(["\n", "\r\n"]).join(
            _random_post_line(rng) for _ in range(25)
        ) + rng.choice(["", "\n"])
        archives.append(
            (
                batch,
                make_zip_archive(
                    {f"old/{batch}.json": _random_post_line(rng), f"{batch}.json": text}
                ),
            )
        )
    archives += [
        archives[1],
        (archives[2][0], archives[2][1][:-30]),
        (BATCHES[3], make_zip_archive({"notes.txt": "nothing"})),
        ("en_geo_2020-04-02", make_zip_archive({"en_geo_2020-04-02.json": ""})),
        ("en_geo_2020-04-03", b""),
    ]
    return [
        {"archive_id": 100 - n, "file_name": batch, "zip_bytes": data}
        for n, (batch, data) in enumerate(archives)
    ]


def _random_merged_csv(rng: random.Random) -> str:
    columns = [
        "is_user_india_based",
        "is_tweet_locations_inc_india",
        "full_text",
        "geo_raw",
        "lang",
    ]
    columns = rng.sample(["tweet_id", *rng.sample(columns, 4)], 5)
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_ALL, 0, 0]),
    )
    writer.writerow(columns)
    for _ in range(rng.choice([0, 15, 15])):
        values = {
            "tweet_id": rng.choice([_random_post_id(rng)] * 9 + ["1.2e18", ""]),
            "full_text": _text(rng),
        }
        fields = [
            values.get(name, rng.choice(["0", "1", "1.0", "", "{'a': 1, 'b': 2}"]))
            for name in columns
        ]
        writer.writerow(rng.choice([fields] * 12 + [fields[1:], [*fields, "x"]]))
    return buffer.getvalue() + rng.choice(["", "", '1,1,1,1,"cut, off\nhere', "1,1"])


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    sequence_numbers = rng.sample(range(10_000), 1_200)
    payloads_by_key = {
        (row["id"], row["file_name"], row["fetched_at"]): row
        for row in (_random_payload(rng) for _ in range(2_000))
    }
    stages = ["cleaned", "Cleaned", "merged", "hydrated", "filtered", "downloaded"]

    def generate_line_rows(make_line) -> list[dict]:
        return [
            {"seq": seq, "file_name": rng.choice(BATCHES), "raw_line": make_line(rng)}
            for seq in sequence_numbers
        ]

    return write_tables(
        folder,
        posts=[
            {"seq": seq, "file_name": rng.choice(BATCHES)} | _random_post(rng)
            for seq in sequence_numbers
        ],
        payloads=[
            row
            for row in payloads_by_key.values()
            for _ in range(rng.choice([1, 1, 1, 2]))
        ],
        post_lines=generate_line_rows(_random_post_line),
        payload_lines=generate_line_rows(_random_payload_line),
        post_archives=_random_archives(rng),
        merged_files=[
            {
                "file_id": n,
                "file_name": BATCHES[n % 4],
                "csv_text": _random_merged_csv(rng),
            }
            for n in range(16)
        ],
        stage_files=[
            {"file_name": batch, "stage": stage}
            for batch, stage in zip(BATCHES[2:], stages)
        ]
        * 2,
    )
