"""Recovering views from rejected messages. The messages in this file are synthetic and deliberately invalid."""

import ast
import json
import re
from datetime import datetime

from tests.compare import connect, collect_sorted_rows
from tests.made_up import LIVE_START, make_payload
from viewtally.functions.payloads import (
    FIELD_TO_COLUMN,
    decode,
    encode,
    filter_rejected,
)
from viewtally.functions.times import DAY_MS, MAX_TIMESTAMP_MS, epoch_ms
from viewtally.operators.salvage import salvage_views
from viewtally.plans import sql_parts
from viewtally.plans.ingestion import quarantine_salvage
from viewtally.schemas import TOPIC_RECORD_SCHEMA

VIEW = (1, "A", "w", 1_735_516_800_123)
VALID_PAYLOAD = make_payload(*VIEW)
RECOVERABLE_PAYLOADS = [
    VALID_PAYLOAD.replace('"', "'"),
    f"[{VALID_PAYLOAD}]",
    VALID_PAYLOAD.replace("}", ',"device":{"userId":2}}'),
    VALID_PAYLOAD.replace("userId", "user_id").replace("postcode", "postCode"),
    make_payload("1", "A", "w", "1735516800123"),
    make_payload(1, "A", "w", 1_735_516_800_123_999),
    make_payload(1, "A", "w", "2024-12-30T01:00:00.123+01:00"),
]
UNRECOVERABLE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "[1]",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD + VALID_PAYLOAD[:-1],
    make_payload(1, {"a": 1}, "w", 1),
    make_payload(None, "A", "w", 1),
    make_payload("guest", "A", "w", 1),
    make_payload(1.5, "A", "w", 1),
    make_payload(2**31, "A", "w", 1),
    make_payload(1, "A", "w", "2024-12-30T01:00:00"),
    make_payload(1, "A", "w", "2024-13-30T01:00:00Z"),
    make_payload(1, "A", "w", MAX_TIMESTAMP_MS + 1),
    make_payload("1", "A", "w", 1_500_000_000),
    make_payload("1", "A", "w", 0),
    make_payload(1, "A", "w", 2**63 - 1),
    make_payload(1, "A", "w", -(2**63)),
]


def reference_salvage_views(payload: str | None, arrival_ms: int) -> list[tuple]:
    """Return the views recovered from a rejected message with their item indexes, using Python's parsers."""
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse(payload)
        except (TypeError, ValueError, SyntaxError):
            continue
        items = value if isinstance(value, list) else [value]
        return [
            (index, *view)
            for index, item in enumerate(items)
            if (view := parse_view(item, arrival_ms))
        ]
    return []


def parse_view(item, arrival_ms: int) -> tuple | None:
    fields = (
        {name.lower().replace("_", ""): value for name, value in item.items()}
        if isinstance(item, dict)
        else {}
    )
    user_id, postcode, webpage, timestamp = (
        fields.get(name.lower()) for name in FIELD_TO_COLUMN
    )
    if str(timestamp).endswith("Z"):
        timestamp = arrival_ms = epoch_ms(datetime.fromisoformat(timestamp))
    if None in (postcode, webpage) or not all(
        re.fullmatch("-?[0-9]+", str(number)) for number in (user_id, timestamp)
    ):
        return None
    plausible_ms = [
        ms
        for ms in (int(timestamp) * 1000, int(timestamp), int(timestamp) // 1000)
        if abs(ms - arrival_ms) <= 7 * DAY_MS
    ]
    return (
        (int(user_id), str(postcode), str(webpage), *plausible_ms)
        if plausible_ms and -(2**31) <= int(user_id) < 2**31
        else None
    )


def test_recovers_timestamp_in_seconds_near_arrival_time(frame):
    payload = (
        '{"user_id": 5, "postcode": "B2", "webpage": "w", "timestamp": 1735516740}'
    )
    views_df = salvage_views(
        filter_rejected(
            decode(frame([(0, 0, LIVE_START, payload)], TOPIC_RECORD_SCHEMA))
        )
    )
    assert collect_sorted_rows(views_df, *FIELD_TO_COLUMN.values()) == [
        (5, "B2", "w", 1_735_516_740_000)
    ]


def test_recovers_only_unambiguous_payloads(frame):
    records_df = frame(
        [
            (0, offset, LIVE_START, payload)
            for offset, payload in enumerate(
                RECOVERABLE_PAYLOADS + UNRECOVERABLE_PAYLOADS
            )
        ],
        TOPIC_RECORD_SCHEMA,
    )
    views_df = salvage_views(filter_rejected(decode(records_df)))
    assert collect_sorted_rows(views_df.select("msg_offset", encode())) == [
        (offset, VALID_PAYLOAD) for offset in range(len(RECOVERABLE_PAYLOADS))
    ]


def test_array_items_are_validated_independently(frame):
    records_df = frame(
        [(0, 0, LIVE_START, f"[{VALID_PAYLOAD},{{}},{VALID_PAYLOAD}]")],
        TOPIC_RECORD_SCHEMA,
    )
    assert collect_sorted_rows(
        salvage_views(filter_rejected(decode(records_df))),
        "item",
        *FIELD_TO_COLUMN.values(),
    ) == [(0, *VIEW), (2, *VIEW)]


def test_salvage_matches_python_reference(spark, data_dir):
    rejected = connect(data_dir).sql(f"""
        SELECT partition_id, msg_offset, reason, payload, epoch_us(arrival_time) // 1000
        FROM {sql_parts.with_reject_reason("view_topic")} WHERE reason IS NOT NULL""")
    expected = [
        (*position, index, reason, *view)
        for *position, reason, payload, arrival_ms in rejected.fetchall()
        for index, *view in reference_salvage_views(payload, arrival_ms)
    ]
    assert expected and collect_sorted_rows(
        quarantine_salvage(spark, data_dir)
    ) == sorted(expected)
