"""Strict payload decoding. All messages in this file are synthetic, and many are deliberately corrupted."""

import json
import random
import re

from tests.compare import collect_sorted_rows
from tests.made_up import MALFORMED_PAYLOADS, make_payload
from viewtally.functions.payloads import (
    FIELD_TO_COLUMN,
    decode,
    encode,
    explode_top_level_fields,
    filter_valid,
)
from viewtally.functions.times import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS

VALID_PAYLOAD = '{"userId":1,"postcode":"A","webpage":"w","timestamp":5}'
PAYLOADS_BY_REASON = {
    None: [
        VALID_PAYLOAD,
        f" \t{VALID_PAYLOAD}\r\n",
        make_payload(-(2**31), "", "", MIN_TIMESTAMP_MS),
        make_payload(2**31 - 1, "\\", '"', MAX_TIMESTAMP_MS),
        make_payload(1, "A", "\\" * 200_000, 5),
        VALID_PAYLOAD.replace('"userId"', '"user\\u0049d"'),
        VALID_PAYLOAD.replace(":1", ":-0"),
        VALID_PAYLOAD.replace("{", '{"userId":{"a":1,"a":2},'),
    ],
    "malformed": [
        None,
        "",
        "null",
        "12",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD + "]}",
        VALID_PAYLOAD + ',{"end":0}]}',
        VALID_PAYLOAD + '],"items":[' + VALID_PAYLOAD,
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace("}", ",}"),
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace(":1", ":01"),
        VALID_PAYLOAD.replace(":1", ":NaN"),
        VALID_PAYLOAD.replace("A", "\t"),
        VALID_PAYLOAD.replace("A", "\\x"),
        "\N{ZERO WIDTH NO-BREAK SPACE}" + VALID_PAYLOAD,
        VALID_PAYLOAD + "\f",
    ],
    "unknown_field": [
        VALID_PAYLOAD.replace("userId", "user_id"),
        VALID_PAYLOAD.replace("postcode", "postCode"),
        '{"":null}',
    ],
    "missing_field": [
        "{}",
        VALID_PAYLOAD.replace('"A"', "null"),
        '{"userId":"x"}',
        VALID_PAYLOAD.replace("}", ',"userId":null}'),
    ],
    "bad_type": [
        *(
            VALID_PAYLOAD.replace(":1", f":{value}")
            for value in ('"1"', "1.0", "1e0", "true", "[1]", 2**31, "9" * 2_000)
        ),
        *(
            VALID_PAYLOAD.replace(":5", f":{value}")
            for value in (
                '"5"',
                "5.0",
                "1e999",
                MIN_TIMESTAMP_MS - 1,
                MAX_TIMESTAMP_MS + 1,
                2**64,
            )
        ),
        *(
            VALID_PAYLOAD.replace('"A"', value)
            for value in ("12", "false", "{}", '["A"]')
        ),
    ],
}
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def parse_object(payload: str | None) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def judge(payload: str | None) -> str | tuple:
    """Return a payload's reject reason, or its four values if valid, using Python's JSON parser."""
    fields = parse_object(payload)
    if fields is None:
        return "malformed"
    if fields.keys() - FIELD_TO_COLUMN.keys():
        return "unknown_field"
    values = tuple(map(fields.get, FIELD_TO_COLUMN))
    if None in values:
        return "missing_field"
    if list(map(type, values)) != [int, str, str, int]:
        return "bad_type"
    return (
        values
        if -(2**31) <= values[0] < 2**31
        and MIN_TIMESTAMP_MS <= values[3] <= MAX_TIMESTAMP_MS
        else "bad_type"
    )


def generate_mutated_payloads(count: int) -> list[str]:
    rng = random.Random(1)
    seed_payloads = [VALID_PAYLOAD] * 8 + [
        make_payload(7, "é", 'a"b', 1, indent=1),
        *filter(None, MALFORMED_PAYLOADS),
    ]
    fragments = [
        *'{}[]",:\\ \n\t-+.0e1s',
        "",
        "",
        "null",
        '"userId":2,',
        '"postcode":3,',
        '"end":0',
        "\\u00e9",
        '\\"',
    ]
    payloads = []
    for _ in range(count):
        text = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.choice([0, 0, 1, 2]) :]
            )
        payloads.append(text)
    return payloads


def test_decode_assigns_first_matching_reject_reason(frame):
    cases = [
        (payload, reason)
        for reason, payloads in PAYLOADS_BY_REASON.items()
        for payload in payloads
    ]
    decoded_df = decode(frame(cases, "payload string, expected string"))
    assert (
        collect_sorted_rows(
            decoded_df.filter("reason IS DISTINCT FROM expected"),
            "payload",
            "expected",
            "reason",
        )
        == []
    )


def test_decode_matches_python_on_mutated_payloads(frame):
    decoded_df = decode(
        frame(
            [(payload,) for payload in generate_mutated_payloads(30_000)],
            "payload string",
        )
    )
    for payload, reason, *values in collect_sorted_rows(
        decoded_df, "payload", "reason", *FIELD_TO_COLUMN.values()
    ):
        assert (reason or tuple(values)) == judge(payload), payload


def test_exploded_fields_match_python_on_mutated_payloads(frame):
    payloads = set(generate_mutated_payloads(10_000))
    expected = [
        (payload, name, JSON_TYPES.get(type(value), "null"))
        for payload in payloads
        for name, value in (parse_object(payload) or {}).items()
    ]
    assert collect_sorted_rows(
        explode_top_level_fields(
            frame([(payload,) for payload in payloads], "payload string")
        )
    ) == sorted(expected)


def test_decode_and_field_extraction_handle_deeply_nested_and_long_payloads(frame):
    nested_json = "[" * 1_100 + '{"a":1}' + "]" * 1_100
    long_text = "n" * 60_000
    members = [
        f'"extra":{nested_json}',
        f'"extra":{nested_json[:-1]}',
        f'"{long_text}":1',
        f'"{long_text}" : 1,"{long_text}":"x"',
        f'"{long_text}":',
    ]
    members += [
        f'"postcode":{nested_json}',
        f'"webpage":{{"{long_text}":[]}}',
        f'"a":["{long_text}":1]',
        f'"webpage":"{long_text}\\":"',
    ]
    members += [
        f'"a":{nested_json.replace("1", "01")}',
        f'"a":"{long_text}":1',
        f'"userId":{nested_json},"userId":2',
    ]
    payloads = [VALID_PAYLOAD.replace("}", f",{member}}}") for member in members] + [
        nested_json,
        f"{VALID_PAYLOAD}{' ' * 60_000}",
    ]
    records_df = frame([(payload,) for payload in payloads], "payload string")

    decoded = collect_sorted_rows(
        decode(records_df), "payload", "reason", *FIELD_TO_COLUMN.values()
    )
    assert [reason or tuple(values) for _, reason, *values in decoded] == list(
        map(judge, sorted(payloads))
    )
    fields = (
        field for payload in payloads for field in (parse_object(payload) or {}).items()
    )
    expected = sorted((name, JSON_TYPES[type(value)]) for name, value in fields)
    assert (
        collect_sorted_rows(
            explode_top_level_fields(records_df), "field_name", "value_kind"
        )
        == expected
    )


def test_encode_writes_nulls_and_escapes_only_what_json_requires(frame):
    views_df = frame(
        [
            (None, None, None, None),
            (2**63 - 1, '"\\/', "\b\t\n\f\r\x00\x1f\x7fé😀", -1),
        ],
        "user_id bigint, postcode string, webpage string, event_ms bigint",
    )
    assert collect_sorted_rows(views_df.select(encode())) == [
        (
            '{"userId":9223372036854775807,"postcode":"\\"\\\\/",'
            '"webpage":"\\b\\t\\n\\f\\r\\u0000\\u001F\x7fé😀","timestamp":-1}',
        ),
        ('{"userId":null,"postcode":null,"webpage":null,"timestamp":null}',),
    ]


def test_filtering_decoded_records_parses_each_payload_once(spark, odd_dir, capsys):
    filter_valid(decode(spark.read.parquet(f"{odd_dir}/view_topic.parquet"))).filter(
        "event_ms > user_id"
    ).explain()
    # One from_json call extracts the values. The other is a fallback that runs only for long, unusually formatted payloads.
    assert sorted(
        re.findall(
            r"from_json\(StructField\(items,ArrayType\((\w+)", capsys.readouterr().out
        )
    ) == [
        "MapType",
        "StructType",
    ]
