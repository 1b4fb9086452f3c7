"""Synthetic input tables for the tests, including edge cases that are rare in real data.

All messages are synthetic, and the malformed ones are intentional.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from viewtally.functions.times import (
    DAY_MS,
    EPOCH,
    MIN_TIMESTAMP_MS,
    HOUR_MS,
    MAX_TIMESTAMP_MS,
    MINUTE_MS,
    epoch_ms,
)
from viewtally.sources.datasets import INPUT_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LIVE_START = datetime(2024, 12, 30, tzinfo=UTC)
ARCHIVE_START = datetime(2024, 12, 19, tzinfo=UTC)
USERS = [7, 7, 7, 0, 1, 2, 2**31 - 1, -(2**31)]
GROUPS = ["raw-sink", "aggregate", "Raw-Sink", ""]
POSTCODES = ["A1 1AA"] * 6 + [
    "a1 1aa",
    "A1 1AA",
    "A1\t1AA ",
    "",
    " ",
    "B2",
    "ß1",
    "SS1",
    "￮",
    "😀",
]
PAGES = [
    "www.x/a",
    "www.x/a?q=1",
    "www.x/a#top?",
    "app.x/b",
    "",
    "?only",
    'www.x/"q"\\\t\x01é😀',
]
PAGES += ["www.x/" + "long" * 900]
DELAYS_MS = [0] * 6 + [
    1,
    10_000,
    10_001,
    19_999,
    20_000,
    20_001,
    80_000,
    -20_000,
    -20_001,
    30 * MINUTE_MS,
    HOUR_MS,
]
DELAYS_MS += [
    DAY_MS + delta_ms
    for delta_ms in (-HOUR_MS, -1, 0, 1, 20_000, 80_000, 140_000, 2 * HOUR_MS)
]
DELAYS_MS += [2 * DAY_MS, 2 * DAY_MS + 1]
OUTLIER_TIMESTAMPS_MS = [0, -1, -60_001, 1_735_600_000, MIN_TIMESTAMP_MS]
INVALID_TIMESTAMPS_MS = [
    None,
    MIN_TIMESTAMP_MS - 1,
    MAX_TIMESTAMP_MS + 1,
    1_735_600_000_000_000,
    2**63 - 1,
    -(2**63),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "gateway timed out",
    '{"userId":1,"postcode":"B2","webpage":"w","timestamp":17',
    '{"userId":1,"postcode":"B2","webpage":"w","timestamp":1} trailing',
    "{'userId':1,'postcode':'B2','webpage':'w','timestamp':1735600000}",
    '{"userId":1,"postcode":"B2","webpage":"w","timestamp":1,"tags":[1],"device":{"a":1},"ok":true}',
    '{"userId":1,"postcode":null,"webpage":"w","timestamp":1}',
    '{"userId":2147483648,"postcode":"B2","webpage":"w","timestamp":1}',
    '{"userId":1,"postcode":12,"webpage":"w","timestamp":1}',
    '{"userId":1,"postcode":"B2","webpage":"w","timestamp":1e3}',
    '{"userId":1,"postcode":"B2","webpage":"w","timestamp":9223372036854775807}',
    '{"userId":1,"postcode":"B2","webpage":"w","timestamp":-9223372036854775808}',
]


def to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def corrupt_parquet_rows(directory: Path) -> None:
    """Corrupt the row groups of each Parquet file. Footers stay intact, so readers can still skip the row groups."""
    for file in directory.glob("*.parquet"):
        content = file.read_bytes()
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + b"\xff" * (footer_start - 4) + content[footer_start:]
        )
        file.with_name(f".{file.name}.crc").unlink()


def ms_to_datetime(ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def make_payload(user_id, postcode, webpage, event_ms, **json_options) -> str:
    fields = {
        "userId": user_id,
        "postcode": postcode,
        "webpage": webpage,
        "timestamp": event_ms,
    }
    return json.dumps(
        fields, **(json_options or {"separators": (",", ":"), "ensure_ascii": False})
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate small tables with ties, duplicates, boundary values, a hot key and out-of-order records."""
    rng = random.Random(seed)
    archived_views = [
        _random_view(rng, timestamp)
        for timestamp in _random_timestamps(rng, ARCHIVE_START, 11, 300)
    ]
    archived_views += (
        rng.choices(archived_views, k=40)
        + [archived_views[0]] * 100
        + [(1, "B2", "www.x/a", MAX_TIMESTAMP_MS)]
    )
    feed = _records(rng, lambda arrival_time: _random_feed_values(rng, arrival_time))
    last_arrival_time = max(record[2] for record in feed)
    counts = {
        (postcode, ms_to_datetime(ms - ms % MINUTE_MS)): rng.choice(
            [0, 1, 1, 2, 5, 10, 11]
        )
        for _, postcode, _, ms in rng.sample(archived_views, 300)
    }
    return {
        "view_topic": _records(
            rng,
            lambda arrival_time: (
                _random_payload(rng, _random_view(rng, arrival_time)),
            ),
        ),
        "view_feed": [
            *feed,
            (
                0,
                10**15,
                last_arrival_time - timedelta(hours=3),
                1,
                "B2",
                "",
                MAX_TIMESTAMP_MS,
            ),
        ],
        "late_topic": _records(
            rng,
            lambda arrival_time: (_random_payload(rng, rng.choice(archived_views)),),
        ),
        "consumer_offsets": [
            (rng.choice(GROUPS), rng.choice([0, 1, 99]), rng.randrange(600), timestamp)
            for timestamp in rng.choices(
                _random_timestamps(rng, LIVE_START, 4, 40), k=80
            )
        ],
        "page_view": [
            (
                user,
                postcode,
                page,
                ms_to_datetime(ms) + timedelta(microseconds=rng.choice([0, 0, 0, 1])),
            )
            for user, postcode, page, ms in archived_views
            if rng.random() < 0.9
        ],
        "raw_files": [
            _random_raw_file(rng, file_id, archived_views)
            for file_id in rng.sample(range(-50, 500), 120)
        ],
        "postcode_view_count": [(*key, count) for key, count in counts.items()],
        "count_updates": _random_updates(rng, list(counts)),
    }


def _random_timestamps(
    rng: random.Random, start: datetime, days: int, count: int
) -> list[datetime]:
    """Generate timestamps in bursts on the half hour, so gaps and delays often fall exactly on a threshold."""
    burst_starts = [
        start + timedelta(minutes=30 * rng.randrange(48 * days))
        for _ in range(count // 6)
    ]
    offsets_us = [
        0,
        0,
        0,
        1,
        999,
        20_000_000,
        59_999_999,
        60_000_000,
        80_000_000,
        120_000_000,
    ]
    return [
        rng.choice(burst_starts) + timedelta(microseconds=rng.choice(offsets_us))
        for _ in range(count)
    ]


def _random_view(rng: random.Random, arrival_time: datetime) -> tuple:
    event_ms = (
        rng.choice(OUTLIER_TIMESTAMPS_MS)
        if rng.random() < 0.04
        else epoch_ms(arrival_time) - rng.choice(DELAYS_MS)
    )
    return rng.choice(USERS), rng.choice(POSTCODES), rng.choice(PAGES), event_ms


def _random_feed_values(rng: random.Random, arrival_time: datetime) -> tuple:
    *fields, event_ms = _random_view(rng, arrival_time)
    fields = [None if rng.random() < 0.05 else value for value in fields]
    return *fields, (
        rng.choice(INVALID_TIMESTAMPS_MS) if rng.random() < 0.06 else event_ms
    )


def _random_payload(rng: random.Random, view: tuple) -> str | None:
    variants = [
        make_payload(*view, indent=1),
        make_payload(*view, sort_keys=True),
        f" {make_payload(*view)}\r",
    ]
    variants.append(rng.choice(MALFORMED_PAYLOADS))
    return rng.choice(variants) if rng.random() < 0.5 else make_payload(*view)


def _records(rng: random.Random, make_values) -> list[tuple]:
    """Generate records whose offsets have gaps and are not in arrival order. Some duplicate earlier values."""
    records = []
    for offset, arrival_time in zip(
        rng.sample(range(-5, 600), 400),
        sorted(_random_timestamps(rng, LIVE_START, 4, 400)),
    ):
        values = (
            rng.choice(records)[3:]
            if records and rng.random() < 0.15
            else make_values(arrival_time)
        )
        records.append(
            (rng.choice([0, 0, 0, 1, 1, -3, 2**40]), offset, arrival_time, *values)
        )
    rng.shuffle(records)
    return records


def _random_raw_file(rng: random.Random, file_id: int, views: list[tuple]) -> tuple:
    lines = [
        _random_payload(rng, view) or ""
        for view in rng.choices(views, k=rng.choice([0, 1, 1, 2, 6]))
    ]
    partition_dir = rng.choice(
        ["year=2024/month=12/day=27"] * 4
        + ["year=2024/month=12/day=28", "", "../else where%"]
    )
    text = "".join(f"{line}\n" for line in lines)
    return (
        file_id,
        partition_dir,
        rng.randrange(-6, 11),
        text[:-1] if rng.random() < 0.2 else text,
    )


def _random_updates(rng: random.Random, existing_keys: list[tuple]) -> list[tuple]:
    new_keys = [
        (rng.choice(POSTCODES), LIVE_START + timedelta(minutes=rng.randrange(90)))
        for _ in range(20)
    ]
    keys = rng.sample(existing_keys, 20) + new_keys + [existing_keys[0]] * 20
    updates = [
        (
            update_id,
            LIVE_START + timedelta(hours=6 * rng.randrange(13)),
            *rng.choice(keys),
            rng.randrange(9),
        )
        for update_id in rng.sample(range(-20, 2_000), 200)
    ]
    return updates + rng.choices(updates, k=30)
