"""Row builders and edge-case rows for every table. All data is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan

from goalcast.columns import (
    FEATURES,
    PROMOTION_FLAGS,
    GOAL_AVERAGES,
    HEADERS,
    NUMERIC_FEATURES,
    ODDS_COLUMNS,
)

NOON = datetime(2020, 3, 1, 12)
TEAM_NAMES = [
    "Alpha",
    "alpha",
    "Alpha ",
    "Béta, Reserves",
    "Miners' Club",
    "",
    " Żur",
    "\U0001f600",
    "Ａ",
    "x" * 300,
]
BAD_DATES = [
    None,
    "",
    "TBC",
    "31/02/20",
    "1/8/2019",
    "2019-08-01",
    " 01/08/19",
    "01/08/19\n",
    "01/08/019",
    "00/00/00",
]


def result(
    match_id: int,
    day_offset: int,
    home: str | None,
    away: str | None,
    fthg=None,
    ftag=None,
    **overrides,
) -> dict:
    """Build a row for any match table, dated `day_offset` days after the start of the season."""
    return {
        "match_id": match_id,
        "season": 201920,
        "division": "VR3",
        "match_date": (date(2019, 8, 1) + timedelta(day_offset)).strftime(
            "%d/%m/%y" if match_id % 2 else "%d/%m/%Y"
        ),
        "home_team": home,
        "away_team": away,
        "fthg": fthg,
        "ftag": ftag,
        "received_at": NOON,
    } | overrides


def make_round_robin_matches(num_groups: int, teams: int = 12) -> list[dict]:
    """Build a double round-robin season (home and away) for each group of teams."""
    pairs = [
        (home, away) for home in range(teams) for away in range(teams) if home != away
    ]
    return [
        result(
            group * len(pairs) + n,
            n * 37 % len(pairs),
            f"G{group}T{home}",
            f"G{group}T{away}",
            n % 4,
            n % 3,
        )
        for group in range(num_groups)
        for n, (home, away) in enumerate(pairs)
    ]


def update(
    update_id: int, minute_offset: int, row: dict, change_kind: str = "upsert"
) -> dict:
    return row | {
        "update_id": update_id,
        "change_kind": change_kind,
        "issued_at": NOON + timedelta(minutes=minute_offset),
    }


def make_fixture(**overrides) -> dict:
    """Build a match fixture in the request format that is valid for scoring."""
    features = {
        HEADERS[name]: 0 if name in PROMOTION_FLAGS else 1.25
        for name in NUMERIC_FEATURES
    }
    return (
        {"div": "VR3", "homeTeam": "Alpha", "awayTeam": "Béta"} | features | overrides
    )


def make_request(
    request_id: int,
    body: str | None,
    minute_offset: int = 0,
    caller_id: int | None = None,
) -> dict:
    received_at = NOON + timedelta(minutes=minute_offset)
    return {
        "request_id": request_id,
        "caller_id": caller_id,
        "received_at": received_at,
        "body": body,
    }


def csv_line(columns=tuple(HEADERS), **overrides) -> str:
    values = dict.fromkeys(FEATURES, "1") | {
        "division": "VR3",
        "match_date": "01/08/19",
        "ftr": "H",
    }
    values |= {
        "home_team": "Alpha",
        "away_team": "Béta",
        "fthg": "2",
        "ftag": "1",
    } | overrides
    return ",".join(values.get(name, "extra") for name in columns)


def csv_header(columns=tuple(HEADERS)) -> str:
    return ",".join(HEADERS.get(name, name) for name in columns)


def make_league_file(path: str, *lines: str, end: str = "\r\n") -> dict:
    return {"file_path": path, "csv_text": end.join(lines), "delivered_at": NOON}


def _make_matches(rng: random.Random, first_id: int, count: int) -> list[dict]:
    rows = []
    for match_id in rng.sample(range(first_id, first_id + count), count):
        home, away = rng.choices([*TEAM_NAMES, None], k=2)
        goals = rng.choices([0, 1, 2, 3, 7, -1, None], [8, 8, 6, 3, 1, 1, 1], k=2)
        row = result(
            match_id,
            rng.randrange(40),
            home,
            away,
            *goals,
            ftr=rng.choice(["H", "D", "A", "h", "", None]),
        )
        row |= {
            "season": rng.choice([201617, 201819, 201920]),
            "division": rng.choice(["VR3", "VR3", "", "Ü/1"]),
        }
        row |= {
            name: rng.choice(
                [1.0, 1.3, 2.5, 3.75, 49.9, 50.0] * 3 + [0.99, inf, -inf, nan, None]
            )
            for name in ODDS_COLUMNS
        }
        row |= {
            name: (
                rng.randrange(2)
                if name in PROMOTION_FLAGS
                else round(rng.randrange(10) / 3, 2)
            )
            for name in FEATURES
        }
        if rng.random() < 0.1:
            row["match_date"] = rng.choice(BAD_DATES)
        if rng.random() < 0.2:
            row[rng.choice([*GOAL_AVERAGES, "home_form_venue"])] = rng.choice(
                [None, nan, inf, -inf]
            )
        rows.append(row)
    return rows


def _make_estimates(rng: random.Random) -> list[dict]:
    edge_case_values = [
        0.0,
        0.5,
        1.005,
        1.125,
        1.5,
        2.675,
        3.999,
        4.0,
        20.0,
        20.01,
        -0.5,
        nan,
        inf,
        None,
    ]
    rows = [
        {
            "batch_id": batch_id,
            "match_id": match_id,
            "side": side,
            "model_version": ["v1", "V1", "v10"][batch_id % 3],
            "home_team": rng.choice([*TEAM_NAMES[:4], 'The "Reds"\n', None]),
            "away_team": rng.choice([*TEAM_NAMES, None]) if side == "home" else None,
            "prediction": (
                rng.choice(edge_case_values)
                if rng.random() < 0.6
                else rng.uniform(0, 4)
            ),
            "scored_at": NOON + timedelta(hours=12 * rng.randrange(3)),
        }
        for batch_id in range(12)
        for match_id in rng.sample(range(-5, 45), 25)
        for side in ("home", "away", "Home")
        if rng.random() < (0.1 if side == "Home" else 0.9)
    ]
    return [*rows, rows[0] | {"batch_id": 99, "side": "neither"}]


def _make_requests() -> list[dict]:
    valid_body = json.dumps(make_fixture())
    feature_key = HEADERS[GOAL_AVERAGES[0]]
    payloads = [
        [make_fixture(), make_fixture(), make_fixture(homeTeam=None, FTHG=3)],
        make_fixture(homeTeam=12, awayTeam=True),
        make_fixture(homeTeam="", awayTeam='A "B" \\ \n \U0001f600'),
        [make_fixture(), make_fixture(div="vr3")],
        [make_fixture(div=None), make_fixture(**{feature_key: "1.5"})],
        [
            make_fixture(**{feature_key: value})
            for value in (None, True, [1], {"a": 1}, "", 1e-7)
        ],
        {},
        [],
        [make_fixture(), 2],
        [make_fixture(), None],
        [[make_fixture()]],
        "text",
        None,
    ]
    bodies = [
        *map(json.dumps, payloads),
        f" \n{valid_body}\t",
        valid_body[:-9],
        valid_body + valid_body,
        valid_body.replace('"', "'"),
        "",
        " ",
        None,
    ]
    return [
        make_request(n, body, 20 * n, [None, 7, 8][n % 3])
        for n, body in enumerate(bodies)
    ]


def _make_league_files() -> list[dict]:
    integer_cases = [
        "+3",
        "007",
        "-1",
        "2147483647",
        "2147483648",
        "1.0",
        "1e1",
        " 1",
        "1L",
        "+",
        "٣",
        "",
    ]
    decimal_cases = [
        ".5",
        "5.",
        "-1.5E-3",
        "1e999",
        "NaN",
        "Infinity",
        "1f",
        "0x10",
        "1.5 ",
        ".",
        "1e",
    ]
    decimal_cases += ['"1,5"', '"1.5"', '""']
    numeric_lines = [csv_line(fthg=text) for text in integer_cases] + [
        csv_line(home_scored_venue=text) for text in decimal_cases
    ]
    team_name_lines = [
        csv_line(home_team='"Béta, Reserves"', away_team=" Alpha "),
        csv_line(home_team='""', division=""),
    ]
    reordered_columns = ("Referee", *reversed(HEADERS), "Referee")
    structural_cases = [
        "",
        csv_line(),
        csv_line(),
        "," * 28,
        " ",
        csv_line() + ",",
        csv_header(),
    ]
    return [
        make_league_file(
            "201920/numbers.csv", csv_header(), *numeric_lines, *team_name_lines, ""
        ),
        make_league_file("201920/shapes.csv", "", csv_header(), *structural_cases),
        make_league_file(
            "archive/201819/any case.csv",
            csv_header(reordered_columns).upper(),
            csv_line(reordered_columns),
            end="\n",
        ),
        make_league_file("2019201/lone header.csv", csv_header()),
        make_league_file(
            "201920/twice.csv",
            csv_header([*HEADERS, "DIV"]),
            csv_line([*HEADERS, "DIV"]),
        ),
        make_league_file(
            "201920/short.csv",
            csv_header(list(HEADERS)[:7]),
            csv_line(list(HEADERS)[:7]),
        ),
        make_league_file("201920/blank.csv", "", "", ""),
        make_league_file("201920/nothing.csv"),
        make_league_file(
            "unlisted.csv", csv_header(), csv_line(fthg="", ftag="", home_team="")
        ),
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    files = _make_league_files()
    training_matches = _make_matches(rng, 0, 300)
    training_matches[0]["division"] = None
    change_kinds = ["upsert", "upsert", "void", "VOID"]
    updates = [
        update(
            n,
            rng.randrange(4),
            row | {"match_id": rng.randrange(-10, 60)},
            rng.choice(change_kinds),
        )
        for n, row in enumerate(_make_matches(rng, 0, 90))
    ]
    seasons = [201819, 201920, None]
    promotion_overrides = [
        {
            "team": rng.choice([*TEAM_NAMES, None]),
            "division": "VR3",
            "season": rng.choice(seasons),
            "promoted": flag,
        }
        for flag in rng.choices([0, 1, 2, None], k=40)
    ]
    manifest_paths = [file["file_path"] for file in files[:-1]] + ["201920/Numbers.csv"]
    tables_allowing_duplicates = {
        "file_manifest": [{"file_path": path} for path in manifest_paths],
        "training_matches": training_matches,
        "prediction_requests": _make_requests(),
        "match_results": _make_matches(rng, 0, 400),
        "result_updates": updates,
        "upcoming_fixtures": _make_matches(rng, 380, 80),
        "promotion_overrides": promotion_overrides,
        "goal_estimates": _make_estimates(rng),
    }
    return {
        table: rows + rows[::5] for table, rows in tables_allowing_duplicates.items()
    } | {"league_files": files}
