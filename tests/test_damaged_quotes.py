"""Fuzz quote parsing against Python's json module using synthetic, randomly corrupted payloads."""

import json
import random

from tests.support import LOADED_AT, table, to_tuples
from tickstrata.sources import fallback_feed

FIELD_VARIANTS = {
    "date": ["1546434000"] * 12 + ["1546434000.0", '"1546434000"', "null", "[1]"],
    "close": ["9.5", "7", "1e2", "null", '"9.5"', '"n/a"', '""', "true", "{}", '["]"]'],
    "volume": ["500", "500", "500.0", "5e2", '"500"', "null", '{"a":[1]}'],
    "note": ['1,"note":2', '"a\\"b:"', '["x","y"]'],
}
PAYLOAD_SUFFIXES = ["]}"] * 12 + [
    ",7]}",
    ',"x"]}',
    "]",
    "]}]",
    ']}],"x":[1',
    ']},"x":1',
    "]} {}",
]


def random_quote(rng):
    def make_bar_json():
        fields = rng.sample(list(FIELD_VARIANTS), rng.randint(2, 4))
        return (
            "{"
            + ",".join(
                f'"{field}": {rng.choice(FIELD_VARIANTS[field])}' for field in fields
            )
            + "}"
        )

    bars = ",".join(make_bar_json() for _ in range(rng.randint(0, 3)))
    return (
        '{"results":[{"historicalDataPrice":['
        + bars
        + "]}"
        + rng.choice(PAYLOAD_SUFFIXES)
    )


def parse_with_python(payload):
    try:
        bars = json.loads(payload)["results"][0]["historicalDataPrice"]
    except ValueError:
        return "malformed", None, None

    def extract_typed_values(field, *types):
        return [bar[field] if type(bar.get(field)) in types else None for bar in bars]

    dates_are_int_or_null = extract_typed_values("date", int) == [
        bar.get("date") for bar in bars
    ]
    verdict = (
        "no_data" if not bars else "usable" if dates_are_int_or_null else "bad_date"
    )
    return (
        verdict,
        extract_typed_values("close", int, float),
        extract_typed_values("volume", int),
    )


def test_invalid_field_does_not_affect_other_fields_or_verdict(spark):
    rng = random.Random(0)
    payloads = [random_quote(rng) for _ in range(1500)]
    raw_df = table(
        spark,
        "fallback_payloads",
        [(0, "A", LOADED_AT, 200, payload) for payload in payloads],
    )
    validated_df = fallback_feed.validate_responses(raw_df)
    rows = to_tuples(
        validated_df.select("payload", "verdict", "records.close", "records.volume")
    )
    assert len(rows) == len(payloads)
    for payload, *parsed in rows:
        assert tuple(parsed) == parse_with_python(payload), payload
