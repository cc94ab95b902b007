"""Shared DuckDB common table expressions (CTEs) and SQL fragments for the reference queries.

Each rule is implemented as simply as possible, using self-joins and recursion, so the reference queries
validate the Spark jobs independently of how those are implemented.
"""

from goalcast.columns import (
    FILE_COLUMNS,
    GOAL_COLUMNS,
    HEADERS,
    NUMERIC_FEATURES,
    ODDS_COLUMNS,
    OPPONENT,
    SIDES,
)
from goalcast.functions.odds import BUCKET_STARTS


def format_list(template: str, values) -> str:
    return ", ".join(template.format(value) for value in values)


def all_finite(columns) -> str:
    return " AND ".join(f"isfinite({column}::DOUBLE)" for column in columns)


def parse_date(column: str) -> str:
    return f"""CASE
        WHEN {column} LIKE '%/0000' THEN NULL
        WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({column}, '%d/%m/%Y')
        WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}')
            THEN try_strptime({column}[1:6] || '20' || {column}[7:8], '%d/%m/%Y')
    END::DATE"""


def result(home: str, away: str) -> str:
    return f"CASE WHEN {home} > {away} THEN 'H' WHEN {home} < {away} THEN 'A' WHEN {home} = {away} THEN 'D' END"


def mean_half_even(sum_expr: str, count_expr: str) -> str:
    return f"round_even(100 * ({sum_expr})::DOUBLE / nullif({count_expr}, 0), 0) / 100"


def round_half_up(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END"


def odds_bucket(odds: str) -> str:
    lower_bounds = (
        f"list_filter({list(BUCKET_STARTS)}::DOUBLE[], lambda start: start <= {odds})"
    )
    return f"CASE WHEN {odds} >= 1 AND NOT isnan({odds}) THEN len({lower_bounds}) - 1 END::INT"


def vocabulary(name: str, table: str, column: str) -> str:
    return f"""{name} AS (
    SELECT {column} AS label, (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::INT AS label_index,
           count(*) AS label_count
    FROM (SELECT DISTINCT * FROM {table}) WHERE {column} IS NOT NULL GROUP BY {column})"""


def team_index(column: str, teams_table: str = "teams") -> str:
    return f"coalesce((SELECT label_index FROM {teams_table} WHERE label = {column}), (SELECT count(*) FROM {teams_table}))::INT"


def played_cte(table: str = "match_results", name: str = "played") -> str:
    """Build the CTEs `<name>` (the played matches in `table`) and `<name>_sides` (one row per match and team)."""
    return f"""{name} AS (
    SELECT * FROM (SELECT DISTINCT * REPLACE ({parse_date("match_date")} AS match_date) FROM {table})
    WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0 AND match_date IS NOT NULL),
{sides_cte(name)}"""


def sides_cte(matches: str) -> str:
    side_queries = [
        f"""SELECT match_id, season, division, match_date, '{side}' AS side, {side}_team AS team,
           {GOAL_COLUMNS[side]} AS scored, {GOAL_COLUMNS[OPPONENT[side]]} AS conceded,
           CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS points FROM {matches}"""
        for side in SIDES
    ]
    return f"{matches}_sides AS ({' UNION ALL '.join(side_queries)})"


def features_cte(matches: str = "played", history: str = "played") -> str:
    """Build `<matches>_described`, the matches with all features. Rows with null goals use only earlier dates."""
    feature_exprs = {}
    for scope, predicate in (
        ("overall", "points IS NOT NULL"),
        ("venue", "same_venue"),
    ):
        season_filter = f"FILTER ({predicate})"
        recent_filter = f"FILTER ({predicate} AND age_{scope} <= 3)"
        feature_exprs[f"prior_{scope}"] = f"count(*) {season_filter}"
        feature_exprs[f"form_{scope}"] = mean_half_even(
            f"sum(points) {recent_filter}", f"3 * count(*) {recent_filter}"
        )
        for goal_column in ("scored", "conceded"):
            feature_exprs[f"{goal_column}_{scope}"] = mean_half_even(
                f"sum({goal_column}) {season_filter}", f"count(*) {season_filter}"
            )
            feature_exprs[f"{goal_column}_{scope}_l3"] = mean_half_even(
                f"sum({goal_column}) {recent_filter}", f"count(*) {recent_filter}"
            )
    prev_season_query = f"SELECT 1 FROM {history}_sides e WHERE e.division = t.division AND e.season = t.season - 101"
    columns = [
        f"{side}.{name} AS {side}_{name}"
        for side in SIDES
        for name in (*feature_exprs, "promoted")
    ]
    return f"""{matches}_pairs AS (
    SELECT t.match_id, t.side, t.division, t.season, t.team, e.scored, e.conceded, e.points,
           e.side = t.side AS same_venue,
           row_number() OVER (PARTITION BY t.match_id, t.side
                              ORDER BY e.match_date DESC, e.match_id DESC) AS age_overall,
           row_number() OVER (PARTITION BY t.match_id, t.side, e.side
                              ORDER BY e.match_date DESC, e.match_id DESC) AS age_venue
    FROM {matches}_sides t LEFT JOIN {history}_sides e
      ON e.division = t.division AND e.season = t.season AND e.team = t.team
     AND (e.match_date, 1, e.match_id) < (t.match_date, (t.scored IS NOT NULL)::INT, t.match_id)),
{matches}_measures AS (
    SELECT match_id, side, {", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())},
           (EXISTS ({prev_season_query}) AND NOT EXISTS ({prev_season_query} AND e.team = t.team))::INT AS promoted
    FROM {matches}_pairs t GROUP BY match_id, side, division, season, team),
{matches}_described AS (
    SELECT m.match_id, m.season, m.division, m.match_date, m.home_team, m.away_team, m.fthg, m.ftag,
           {", ".join(columns)}
    FROM {matches} m
    JOIN {matches}_measures home ON home.match_id = m.match_id AND home.side = 'home'
    JOIN {matches}_measures away ON away.match_id = m.match_id AND away.side = 'away')"""


VALID_ODDS_PREDICATE = " AND ".join(
    f"isfinite({column}) AND {column} >= 1" for column in ODDS_COLUMNS
)

USABLE_CTE = f"""usable AS (
    SELECT DISTINCT * FROM training_matches
    WHERE division IS NOT NULL AND fthg >= 0 AND ftag >= 0 AND {all_finite(NUMERIC_FEATURES)})"""

UPCOMING_CTE = f"""upcoming AS (
    SELECT *, NULL::INT AS fthg, NULL::INT AS ftag
    FROM (SELECT DISTINCT * REPLACE ({parse_date("match_date")} AS match_date) FROM upcoming_fixtures)
    WHERE home_team <> away_team AND match_date IS NOT NULL),
{sides_cte("upcoming")}, {features_cte("upcoming")}"""

CORRECTED_CTE = """deciding AS (
    SELECT * FROM result_updates
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY issued_at DESC, update_id DESC) = 1),
corrected AS (
    SELECT match_id, season, division, match_date, home_team, away_team, fthg, ftag, update_id
    FROM deciding WHERE change_kind <> 'void'
    UNION
    SELECT match_id, season, division, match_date, home_team, away_team, fthg, ftag, NULL
    FROM match_results WHERE match_id NOT IN (SELECT match_id FROM deciding))"""

LABELLED_CTE = """latest AS (
    SELECT model_version, match_id, side, prediction FROM goal_estimates WHERE isfinite(prediction)
    QUALIFY row_number() OVER (PARTITION BY model_version, match_id, side ORDER BY scored_at DESC, batch_id DESC) = 1),
labelled AS (
    SELECT *, CASE side WHEN 'home' THEN fthg WHEN 'away' THEN ftag END AS goals, prediction - goals AS miss
    FROM latest JOIN (SELECT DISTINCT * FROM match_results) USING (match_id) WHERE goals >= 0)"""


def is_of_type(field: str, sql_type: str) -> str:
    if sql_type == "int":
        return f"(regexp_full_match({field}, '[+-]?[0-9]+') AND try_cast({field} AS INT) IS NOT NULL)"
    decimal_pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return f"(regexp_full_match({field}, {decimal_pattern}) AND coalesce(isfinite(try_cast({field} AS DOUBLE)), false))"


def _field_by_header(header: str) -> str:
    return f"fields[list_position(names, '{header.lower()}')]"


_LOWER_HEADERS = [header.lower() for header in HEADERS.values()]
_VALID_NUMBERS_PREDICATE = " AND ".join(
    f"({_field_by_header(c.header)} = '' OR {is_of_type(_field_by_header(c.header), c.type)})"
    for c in FILE_COLUMNS
    if c.type != "string"
)

LEAGUE_RECORDS_CTE = rf"""file_lines AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_path, string_split_regex(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
          FROM league_files)),
split_lines AS (
    SELECT *, line_no > min(line_no) OVER (PARTITION BY file_path) AS is_record,
           list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1), lambda f: trim(f, '"')) AS fields
    FROM file_lines WHERE line <> ''),
headers AS (
    SELECT file_path, fields AS header, list_transform(fields, lambda name: lower(name)) AS names
    FROM split_lines WHERE NOT is_record),
layouts AS (
    SELECT file_path, bool_and(mentions = 1) AS complete, count(*) FILTER (mentions = 0) AS missing_columns
    FROM (SELECT file_path, len(list_filter(names, lambda name: name = wanted)) AS mentions
          FROM (SELECT file_path, names, unnest({_LOWER_HEADERS}) AS wanted FROM headers))
    GROUP BY file_path),
records AS (
    SELECT file_path, line_no, line, fields, names,
           CASE WHEN len(fields) < len(names) THEN 'too_few_fields'
                WHEN len(fields) > len(names) THEN 'too_many_fields'
                WHEN NOT ({_VALID_NUMBERS_PREDICATE}) THEN 'bad_number' END AS reason
    FROM split_lines JOIN headers USING (file_path) JOIN layouts USING (file_path) WHERE complete AND is_record),
loaded AS (
    SELECT file_path, try_cast(regexp_extract(file_path, '^([0-9]{{6}})/', 1) AS INT) AS season,
           {", ".join(f"try_cast(nullif({_field_by_header(c.header)}, '') AS {c.type}) AS {c.name}" for c in FILE_COLUMNS)}
    FROM records WHERE reason IS NULL)"""

STORED_LABELS_CTE = """labels AS (
    SELECT vocabulary, unnest(label_list) AS label, (generate_subscripts(label_list, 1) - 1)::INT AS label_index
    FROM stored_labels),
divisions AS (SELECT * FROM labels WHERE vocabulary = 'division'),
teams AS (SELECT * FROM labels WHERE vocabulary = 'team')"""


def _json_number(name: str) -> str:
    value = f"try_cast(fixture ->> '{HEADERS[name]}' AS DOUBLE)"
    is_number = (
        f"json_type(fixture -> '{HEADERS[name]}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END AS {name}"


FIXTURES_CTE = f"""bodies AS (
    SELECT request_id, caller_id, received_at,
           CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
                WHEN doc IS NOT NULL THEN [doc] END AS items
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json(body) END AS doc FROM prediction_requests)),
readable AS (
    SELECT * FROM bodies WHERE len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items)),
fixtures AS (
    SELECT *, fixture ->> 'div' AS division, fixture ->> 'homeTeam' AS home_team, fixture ->> 'awayTeam' AS away_team,
           {", ".join(map(_json_number, NUMERIC_FEATURES))}
    FROM (SELECT request_id, (generate_subscripts(items, 1) - 1)::INT AS fixture_no, unnest(items) AS fixture
          FROM readable))"""

ACCEPTED_CTE = f"""{STORED_LABELS_CTE}, {FIXTURES_CTE},
faults AS (
    SELECT request_id, label_index IS NULL AS bad_division, ({all_finite(NUMERIC_FEATURES)}) IS NOT TRUE AS bad_input
    FROM fixtures LEFT JOIN divisions ON label = division),
accepted AS (
    SELECT fixtures.*, label_index AS division_index FROM fixtures JOIN divisions ON label = division
    WHERE request_id NOT IN (SELECT request_id FROM faults WHERE bad_division OR bad_input))"""


def decision_paths_cte(table: str, key_columns: str) -> str:
    """Build the recursive `paths` CTE: each tree node that a row visits, with its contribution to the prediction."""
    features = ("division_index", *NUMERIC_FEATURES)
    feature_columns = ", ".join(features)
    when_clauses = " ".join(f"WHEN {i} THEN {name}" for i, name in enumerate(features))
    return f"""nodes AS MATERIALIZED (
    SELECT side, tree_no, node_no, prediction, left_child, right_child, split_rule.feature_index AS feature,
           CASE WHEN split_rule.num_categories = -1 THEN split_rule.left_values[1] END AS threshold,
           CASE WHEN split_rule.num_categories <> -1 THEN split_rule.left_values END AS categories
    FROM stored_trees),
paths AS (
    SELECT {key_columns}, {feature_columns}, side, tree_no, node_no, prediction, left_child < 0 AS is_leaf,
           NULL::INT AS credited_feature, 0::DOUBLE AS credit
    FROM (SELECT *, unnest((SELECT list(nodes) FROM nodes WHERE node_no = 0), max_depth := 2) FROM {table})
    UNION ALL
    SELECT {key_columns}, {feature_columns}, side, tree_no, node_no, child.prediction, child.left_child < 0, step.feature,
           child.prediction - step.prediction
    FROM (SELECT p.* EXCLUDE (node_no), feature,
                 if(coalesce(CASE feature {when_clauses} END <= threshold, list_contains(categories, division_index)),
                    left_child, right_child) AS node_no
          FROM paths p JOIN nodes USING (side, tree_no, node_no) WHERE NOT is_leaf) step
    JOIN nodes child USING (side, tree_no, node_no))"""


def poisson_probability(condition_template: str, home_mean: str, away_mean: str) -> str:
    """Build SQL summing the Poisson probabilities of scorelines whose home goals `h` and away goals `a` meet a condition."""

    def poisson_pmf(mean: str) -> str:
        goal_counts = f"range((4 * least({mean}, 20))::INT + 18)"
        return f"list_transform({goal_counts}, lambda k: exp(-{mean}) * pow({mean}, k) / gamma(k + 1))"

    condition = condition_template.format(h="(h - 1)", a="(a - 1)")
    inner_sum = f"list_sum(list_transform({poisson_pmf(away_mean)}, lambda q, a: if({condition}, p * q, 0)))"
    return (
        f"list_sum(list_transform({poisson_pmf(home_mean)}, lambda p, h: {inner_sum}))"
    )
