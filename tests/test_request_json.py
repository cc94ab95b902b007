"""Tests for request body parsing in Spark, checked against Python's strict JSON parser."""

import json
import math
import random

from goalcast.columns import NUMERIC_FEATURES
from goalcast.operators.requests import check_requests
from goalcast.sources.request_json import (
    INPUT_FIELDS,
    LABEL_FIELDS,
    parse_fixture_names,
    parse_fixtures,
)
from tests.odd_rows import make_fixture, make_request
from tests.support import assert_same_rows, create_df

VALID_BODY = json.dumps(make_fixture(note={"list": [1, "a\\b", None]}))

# Synthetic request bodies that are intentionally malformed or unusual.
EDGE_CASE_BODIES = [
    *(
        VALID_BODY + suffix
        for suffix in (" x", ",", "}", "]", ",{}", "],[{}", "]]}", ',"a":1', "\x00")
    ),
    *(f"[{VALID_BODY}]{suffix}" for suffix in (",null", "]", "]}", ",[]", "\r\n")),
    *(
        f"[{VALID_BODY}]{suffix}"
        for suffix in (
            ",null]} garbage",
            ',null],"x":[1',
            ',[{"div":"x"}]]}',
            f'],"items":[[{VALID_BODY}]',
        )
    ),
    *(
        VALID_BODY.replace("1.25", value, 1)
        for value in (
            "NaN",
            "-Infinity",
            "1e999",
            "01",
            "+1",
            "1.",
            ".5",
            "1E2",
            "-0.0",
        )
    ),
    *(
        VALID_BODY.replace("1.25", value, 1)
        for value in ("1" + "0" * 50, "0.1234567890123456789012")
    ),
    *(
        VALID_BODY.replace("1.25", value, 1)
        for value in ('"NaN"', '"1.5"', '""', "true", '{"a":1,"a":2}')
    ),
    *(
        VALID_BODY[:-1] + f',"HomeTeamPromoted":{value}}}'
        for value in ("1", '"1"', "null")
    ),
    *(
        VALID_BODY[:-1] + f',"div":{value}}}'
        for value in ('"\\u0056R3"', "null", "3", "[1, 2]", '{"b": 1, "a": true}')
    ),
    VALID_BODY.replace('"div"', '"\\u0064iv"'),
    VALID_BODY.replace('"div"', '"Div"'),
    VALID_BODY.replace("Alpha", "Al\tpha"),
    VALID_BODY.replace("note", "error"),
    f"/* hello */ {VALID_BODY}",
    f"[{VALID_BODY},]",
    f"﻿{VALID_BODY}",
    f"\x0c[{VALID_BODY}]",
    '[""]',
    "true",
    "1 2",
]


def make_fuzzed_body(rng: random.Random) -> str:
    """Generate a synthetic request body by randomly mutating one or two characters of a valid one."""
    body = rng.choice([VALID_BODY, f"[{VALID_BODY}, {VALID_BODY}]"])
    for _ in range(rng.randint(1, 2)):
        position = rng.choice(
            [n for n, character in enumerate(body) if not character.isalpha()]
        )
        body = (
            body[:position]
            + rng.choice([*'{}[]",:\\ 0-e.n', ""])
            + body[position + rng.randint(0, 1) :]
        )
    return body


def reference_parse_request(body: str) -> tuple[str, list[dict]]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def to_number(value) -> float | None:
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    def to_string(value) -> str | None:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "not_json", []
    items = parsed if isinstance(parsed, list) else [parsed]
    if not all(isinstance(item, dict) for item in items):
        return "wrong_shape", []
    fixtures = [
        {name: to_string(item.get(field)) for name, field in LABEL_FIELDS.items()}
        | {name: to_number(item.get(field)) for name, field in INPUT_FIELDS.items()}
        for item in items
    ]
    error_flags = {
        "empty": not fixtures,
        "unknown_division": any(row["division"] != "VR3" for row in fixtures),
        "bad_input": any(
            row[name] is None for row in fixtures for name in NUMERIC_FEATURES
        ),
    }
    return (
        next((status for status, failed in error_flags.items() if failed), "accepted"),
        fixtures,
    )


def test_request_parsing_matches_strict_json_parser(spark):
    rng = random.Random(3)
    bodies = EDGE_CASE_BODIES + [make_fuzzed_body(rng) for _ in range(3000)]
    expected = [reference_parse_request(body) for body in bodies]
    requests_df = create_df(
        spark,
        "prediction_requests",
        [make_request(n, body) for n, body in enumerate(bodies)],
    ).repartition(4)

    statuses = dict(
        check_requests(requests_df, ["VR3"]).select("request_id", "status").collect()
    )
    assert [
        (body, statuses[n])
        for n, body in enumerate(bodies)
        if statuses[n] != expected[n][0]
    ] == []
    assert_same_rows(
        parse_fixtures(requests_df),
        [
            {"request_id": request_id, "fixture_no": fixture_no} | row
            for request_id, (_, fixtures) in enumerate(expected)
            for fixture_no, row in enumerate(fixtures)
        ],
    )


def test_invalid_field_is_isolated_and_names_are_preserved_verbatim(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    non_strings = [
        "1.50",
        "1e2",
        "1e999",
        "-0",
        "true",
        '{"a":1,"a":2.0}',
        '[1E+2,"3\\"4"]',
    ]
    strings = ['"1.50"', '"true"', '"1860 \\"Reds\\": 2"']
    bodies = [VALID_BODY.replace('"Alpha"', name) for name in non_strings + strings]
    bodies.append(
        f"""[{VALID_BODY}, {VALID_BODY.replace("1.25", '{"a":1,"a":2}', 1)}]"""
    )
    requests_df = create_df(
        spark,
        "prediction_requests",
        [make_request(n, body) for n, body in enumerate(bodies)],
    )
    decoded = [*map(json.loads, strings), "Alpha", "Alpha"]
    assert [
        row.home_team for row in sorted(parse_fixtures(requests_df).collect())
    ] == non_strings + decoded
    assert [
        row.home_team for row in sorted(parse_fixture_names(requests_df).collect())
    ] == [None] * len(non_strings) + decoded
    statuses = [
        row.status
        for row in check_requests(requests_df, ["VR3"]).orderBy("request_id").collect()
    ]
    assert statuses == ["accepted"] * (len(bodies) - 1) + ["bad_input"]
