"""Test request validation against Python's JSON parser, using synthetic and deliberately corrupted request bodies."""

import json
import math
import random
import re
from datetime import date

from daywatch import schemas
from daywatch.queries.live import validate_activity_requests
from daywatch.sources.json_requests import validate_requests
from daywatch.sources.tables import DataFolder, create_small_table
from tests.made_up import make_session

VALID_BODY = json.dumps(make_session(), default=str)


def parse_field(name: str, value):
    """Return the parsed field value, or None if it is invalid."""
    text = value if isinstance(value, str) else json.dumps(value)
    if name == "data_transferred_mb":
        is_number = re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
        )
        return float(text) if is_number and math.isfinite(float(text)) else None
    if name == "usb_connected":
        return {"true": True, "1": True, "false": False, "0": False}.get(text.lower())
    if not isinstance(value, str):
        return None
    if name == "date":
        try:
            return (
                date.fromisoformat(value)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
                else None
            )
        except ValueError:
            return None
    return (
        value
        if name != "login_time"
        or re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d", value)
        else None
    )


def get_expected_outcome(body: str | None) -> dict:
    null_values = dict.fromkeys(schemas.ACTIVITY_FIELDS)
    try:
        payload = json.loads(body or "", parse_constant=int)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return {"status": "malformed", "bad_fields": [], **null_values}
    values = {
        name: parse_field(name, payload.get(name)) for name in schemas.ACTIVITY_FIELDS
    }
    bad_fields = sorted(name for name, value in values.items() if value is None)
    return {
        "status": "invalid" if bad_fields else "accepted",
        "bad_fields": bad_fields,
        **(null_values if bad_fields else values),
    }


def assert_outcomes(spark, bodies: list[str | None]) -> None:
    requests_df = create_small_table(
        spark, [{"body": body} for body in bodies], schemas.schema(body=schemas.STRING)
    )
    actual = validate_requests(requests_df).toArrow().to_pylist()
    assert len(actual) == len(bodies)
    for row in actual:
        assert row == {"body": row["body"], **get_expected_outcome(row["body"])}


def test_body_must_be_single_json_object(spark):
    suffixes = [
        "",
        "\n ",
        " x",
        VALID_BODY,
        f",{VALID_BODY}",
        "]}",
        ',{"closed":1}]}',
        ',{"closed_":1}]}',
        "}",
        ",",
    ]
    edge_cases = [
        None,
        "",
        "null",
        "5",
        '""',
        "{}",
        f"[{VALID_BODY}]",
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace(", ", ",\n"),
    ]
    assert_outcomes(
        spark,
        [VALID_BODY + suffix for suffix in suffixes]
        + edge_cases
        + ['{}],"items":[' + VALID_BODY],
    )


def test_validates_field_types_using_last_value_of_duplicate_keys(spark):
    values = [
        *(
            "null",
            "true",
            "1",
            "0",
            "2",
            "1.0",
            "-0.5e2",
            "1e999",
            "NaN",
            "01",
            "[]",
            '["_"]',
            '{"a":1,"a":"_"}',
        ),
        *('""', '"_"', '"5"', '"05"', '" 5"', '"1e999"', '"TRUE"', '"yes"'),
        *('"2026-04-06"', '"2026-04-31"', '"23:59:59"'),
        *(
            r'"\u0031"',
            r'"a\\"',
            r'"a\"b"',
            r'"\x"',
            r'"\u12"',
            '"tab\there"',
            '"' + '\\"é' * 20_000 + '"',
        ),
    ]
    field_names = [
        "name",
        "date",
        "login_time",
        "data_transferred_mb",
        "usb_connected",
        "Name",
        "closed",
        r"n\u0061me",
    ]
    assert_outcomes(
        spark,
        [
            f'{VALID_BODY[:-1]}, "{name}": {value}}}'
            for name in field_names
            for value in values
        ],
    )


def test_fuzzed_bodies_match_reference(spark):
    rng = random.Random(11)
    bodies = [VALID_BODY[:length] for length in range(len(VALID_BODY))]
    for _ in range(3000):
        characters = list(VALID_BODY)
        for _ in range(rng.randint(1, 2)):
            characters[rng.randrange(len(characters))] = rng.choice(
                ["", *'"\\{}[],:_ 1e\n']
            )
        bodies.append("".join(characters))
    assert_outcomes(spark, bodies)


def test_sample_requests_match_reference(spark, sample_dir):
    bodies = {
        row.request_id: row.body
        for row in DataFolder(spark, sample_dir)["activity_requests"].collect()
    }
    actual = validate_activity_requests(spark, sample_dir).toArrow().to_pylist()
    assert sorted(row["request_id"] for row in actual) == sorted(bodies)
    for row in actual:
        expected = get_expected_outcome(bodies[row.pop("request_id")])
        assert row == {name: expected[name] for name in row}
