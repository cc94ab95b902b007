"""JSON parsing and serialization for prediction requests and responses.

A request body is *valid* if it is strict JSON and either a single fixture object or an array containing only
fixture objects. A response is `{"predictions": [...]}`.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalcast.columns import HEADERS, NUMERIC_FEATURES
from goalcast.functions.numbers import finite_or_null
from goalcast.functions.reuse import with_pushdown_barrier
from goalcast.sources.tables import is_table, read_with_schema
from goalcast.sources.text_files import (
    MAX_WHOLE_FILE_BYTES,
    split_lines,
    read_text_files,
    strip_bom,
)

# Mappings from column names to JSON field names, for fixtures and predictions.
LABEL_FIELDS = {"division": "div", "home_team": "homeTeam", "away_team": "awayTeam"}
INPUT_FIELDS = {name: HEADERS[name] for name in NUMERIC_FEATURES}
PREDICTION_FIELDS = {
    "home_team": "homeTeam",
    "away_team": "awayTeam",
    "home_team_score": "homeTeamScore",
    "away_team_score": "awayTeamScore",
}
REQUEST_ID_FIELD = "requestId"
MATCH_ID_FIELD = "matchId"

_WHITE_SPACE = " \t\r\n"
# Marks the wrappers and tags this module adds to a body. It is random, so callers can't include it in a request.
_SENTINEL = f"m{uuid.uuid4().hex}"
_CORRUPT_RECORD_COLUMN = f"error_{_SENTINEL}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER_PATTERN = rf'\G((?:[^-"0-9]++|"{_STRING_TAIL_PATTERN})*+)([-+.0-9eE]++)'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+")({_STRING_TAIL_PATTERN})'
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, bound to a lambda variable so that repeated references evaluate it only once."""
    return F.transform(F.array(value), func)[0]


def _parse_strictly(
    text: Column, sql_type: str, func: Callable[[Column], Column]
) -> Column:
    """Parse `text` and apply `func`, or return null unless `text` is exactly one JSON value of `sql_type`.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in an array followed
    by a sentinel, which must parse as the second and last element. Text that closes the array early loses the sentinel.
    """
    sentinel_element = f'[{{"{LABEL_FIELDS["division"]}":"{_SENTINEL}"}}]'
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_element}]}}")
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        is_single_value = (F.array_size(items) == 2) & F.get(items, 1).cast(
            "string"
        ).contains(_SENTINEL)
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull() & is_single_value, func(items[0])
        )

    return _evaluate_once(
        F.from_json(
            wrapped,
            f"{_SENTINEL} array<{sql_type}>, {_CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def is_json(body: Column) -> Column:
    """Return whether `body` is strict JSON, regardless of its schema."""
    return _parse_strictly(body, "string", lambda _: F.lit(True)).isNotNull()


def _parse_objects(
    body: Column, field_types: dict[str, str], convert: Callable[[Column], Column]
) -> Column:
    """Parse and convert each object in `body`. Return null if the body is invalid or a field has the wrong type."""
    is_array = F.btrim(body, F.lit(_WHITE_SPACE)).startswith("[")
    array_json = F.when(is_array, body).otherwise(
        F.concat(F.lit("["), body, F.lit("]"))
    )
    fields = ", ".join(
        f"`{field}`: {sql_type}" for field, sql_type in field_types.items()
    )

    def convert_objects(objects: Column) -> Column:
        is_valid = ((F.size(objects) == 1) | is_array) & F.forall(objects, F.isnotnull)
        return F.when(is_valid, F.transform(objects, convert))

    return _parse_strictly(array_json, f"array<struct<{fields}>>", convert_objects)


def _parse_with_fallback(
    fast_path: Column, pattern: str, replacement: str, parse: Callable[[Column], Column]
) -> Column:
    """Return the fast-path result if unambiguous; otherwise tag values in `body` with the sentinel and `parse` it.

    On the fast path, a single type mismatch fails the whole body, and non-string label values may lose their
    original formatting. Few bodies need the fallback.
    """

    def is_ambiguous(fixture: Column) -> Column:
        labels = F.concat_ws("\n", *[fixture[name] for name in LABEL_FIELDS])
        return labels.rlike(r'(?m)^(?:[-0-9"{\[]|true$|false$)')

    body = F.col("body")
    fallback = F.when(
        is_json(body),
        _evaluate_once(F.regexp_replace(body, pattern, replacement), parse),
    )
    return _evaluate_once(
        fast_path,
        lambda fixtures: F.when(~F.exists(fixtures, is_ambiguous), fixtures).otherwise(
            fallback
        ),
    )


def with_fixtures(requests: DataFrame) -> DataFrame:
    """Add `fixtures`: an array of `division`, `home_team`, `away_team`, `match_id` and `inputs`; null if invalid.

    `inputs` holds the 18 model inputs, each null unless it is a finite JSON number. A non-string label is
    represented by its JSON text without whitespace. `match_id` comes from the optional `matchId` field.
    """

    def parse(
        body: Column, input_type: str, to_double: Callable, to_text: Callable
    ) -> Column:
        def convert_fixture(fixture: Column) -> Column:
            labels = [
                to_text(fixture[field]).alias(name)
                for name, field in LABEL_FIELDS.items()
            ]
            match_id = to_text(fixture[MATCH_ID_FIELD]).try_cast("bigint")
            values = F.array(*[fixture[field] for field in INPUT_FIELDS.values()])
            inputs = F.transform(values, lambda value: finite_or_null(to_double(value)))
            return F.struct(*labels, match_id.alias("match_id"), inputs.alias("inputs"))

        string_fields = dict.fromkeys(
            [*LABEL_FIELDS.values(), MATCH_ID_FIELD], "string"
        )
        return _parse_objects(
            body,
            string_fields | dict.fromkeys(INPUT_FIELDS.values(), input_type),
            convert_fixture,
        )

    # The fallback rewrites every number as a tagged string, which avoids type mismatches and preserves formatting.
    def parse_tagged_number(value: Column) -> Column:
        return F.when(
            value.startswith(_SENTINEL),
            F.replace(value, F.lit(_SENTINEL)).try_cast("double"),
        )

    def strip_sentinels(value: Column) -> Column:
        return F.regexp_replace(value, f'"?{_SENTINEL}"?', "")

    fast_path = parse(F.col("body"), "double", lambda value: value, lambda value: value)
    fixtures = _parse_with_fallback(
        fast_path,
        _NEXT_NUMBER_PATTERN,
        f'$1"{_SENTINEL}$2{_SENTINEL}"',
        lambda body: parse(body, "string", parse_tagged_number, strip_sentinels),
    )
    return requests.withColumn("fixtures", with_pushdown_barrier(fixtures))


def parse_fixtures(requests: DataFrame) -> DataFrame:
    """Return one typed row per fixture in each valid request, scorable or not, deduplicating repeated requests."""
    fixtures = with_fixtures(requests).select(
        "request_id", F.posexplode("fixtures").alias("fixture_no", "fixture")
    )
    labels = [f"fixture.{name}" for name in LABEL_FIELDS]
    inputs = [
        F.col("fixture.inputs")[index].alias(name)
        for index, name in enumerate(NUMERIC_FEATURES)
    ]
    return fixtures.select("request_id", "fixture_no", *labels, *inputs).distinct()


def parse_fixture_names(requests: DataFrame) -> DataFrame:
    """Return each fixture's division and teams (null unless JSON strings), deduplicating repeated requests."""

    def parse(body: Column, to_text: Callable[[Column], Column]) -> Column:
        def extract_names(fixture: Column) -> Column:
            return F.struct(
                *[
                    to_text(fixture[field]).alias(name)
                    for name, field in LABEL_FIELDS.items()
                ]
            )

        return _parse_objects(
            body, dict.fromkeys(LABEL_FIELDS.values(), "string"), extract_names
        )

    def parse_tagged_string(value: Column) -> Column:
        return F.when(
            value.startswith(_SENTINEL), F.substr(value, F.lit(len(_SENTINEL) + 1))
        )

    fast_path = parse(F.col("body"), lambda value: value)
    fixtures = _parse_with_fallback(
        fast_path,
        _NEXT_STRING_VALUE_PATTERN,
        f"$1{_SENTINEL}$2",
        lambda body: parse(body, parse_tagged_string),
    )
    exploded = requests.select(
        "request_id", F.posexplode(fixtures).alias("fixture_no", "names")
    )
    return exploded.select("request_id", "fixture_no", "names.*").distinct()


def read_requests(
    spark: SparkSession, location: str, body_per_file: bool = False
) -> DataFrame:
    """Read requests from a `.parquet` table, or from text files with one body per line or per file."""
    if is_table(location):
        return read_with_schema(spark, location, "prediction_requests")
    whole_files, large_file_lines = read_text_files(
        spark,
        location,
        whole_file_bytes=math.inf if body_per_file else MAX_WHOLE_FILE_BYTES,
    )
    requests = extract_file_requests(whole_files, body_per_file)
    return (
        requests
        if large_file_lines is None
        else requests.unionByName(_with_request_id(large_file_lines))
    )


def extract_file_requests(files: DataFrame, body_per_file: bool) -> DataFrame:
    """Extract requests from a batch or streaming DataFrame of (file_path, text), preserving any other columns."""
    text = F.col("text")
    bodies = F.posexplode(
        F.array(strip_bom(text)) if body_per_file else split_lines(text)
    ).alias("line_no", "line")
    return _with_request_id(
        files.select("*", bodies)
        .drop("text")
        .withColumn("line_no", F.col("line_no").cast("long") + 1)
    )


def _with_request_id(lines: DataFrame) -> DataFrame:
    """Convert non-empty lines to requests, keyed by `requestId` or else a hash of the path, line number and text."""
    explicit_id = F.get_json_object("line", f"$.{REQUEST_ID_FIELD}").try_cast("bigint")
    columns = {
        "request_id": F.coalesce(
            explicit_id, F.xxhash64("file_path", "line_no", "line")
        ),
        "body": F.col("line"),
    }
    return (
        lines.filter(F.col("line") != "")
        .withColumns(columns)
        .drop("file_path", "line_no", "line")
    )


def write_requests(fixtures: DataFrame, folder: str) -> None:
    """Write one request per fixture as JSON Lines, using `match_id` as the `requestId`."""
    fields = {"match_id": REQUEST_ID_FIELD} | LABEL_FIELDS | INPUT_FIELDS
    renamed = fixtures.select(
        *[F.col(name).alias(field) for name, field in fields.items()]
    )
    renamed.write.json(folder, ignoreNullFields=False)


def write_matchday_requests(fixtures: DataFrame, folder: str) -> None:
    """Write one request file per division and match date, as an indented array of fixtures with their `matchId`.

    Brackets and commas are written with each fixture's line, so a full request is never aggregated in memory.
    """
    fields = {"match_id": MATCH_ID_FIELD} | LABEL_FIELDS | INPUT_FIELDS
    fixture_json = F.to_json(
        F.struct(*[F.col(name).alias(field) for name, field in fields.items()])
    )
    request_window = Window.partitionBy("request").orderBy("match_id")
    prefix = F.when(F.lag("match_id").over(request_window).isNull(), "[\n  ").otherwise(
        "  "
    )
    suffix = F.when(F.lead("match_id").over(request_window).isNull(), "\n]").otherwise(
        ","
    )
    keyed_fixtures = fixtures.withColumn(
        "request", F.concat_ws("-", "match_date", F.md5("division"))
    )
    lines = keyed_fixtures.select("request", F.concat(prefix, fixture_json, suffix))
    lines.write.partitionBy("request").option("maxRecordsPerFile", 0).text(folder)


def build_responses(predictions: DataFrame, key: str, order_by: str) -> DataFrame:
    """Build one `response` and `prediction_count` per `key` from rows with both scores, sorted by `order_by`.

    Predictions are serialized to JSON before the shuffle, so the task that builds a response only has to sort
    the fragments and concatenate them into the single line that the format requires.
    """
    prediction = F.struct(
        *[F.col(name).alias(field) for name, field in PREDICTION_FIELDS.items()]
    )
    is_scored = (
        F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull()
    )
    fragment = F.when(
        is_scored,
        F.struct(
            order_by, F.to_json(prediction, {"ignoreNullFields": "false"}).alias("json")
        ),
    )
    grouped = predictions.groupBy(key).agg(
        F.sort_array(F.collect_list(fragment)).alias("pieces")
    )
    response = F.concat(
        F.lit('{"predictions":['), F.array_join("pieces.json", ","), F.lit("]}")
    )
    return grouped.select(
        key,
        F.size("pieces").cast("bigint").alias("prediction_count"),
        response.alias("response"),
    )


def write_responses(responses: DataFrame, key: str, folder: str) -> DataFrame:
    """Write `build_responses` output as JSON Lines (key, count and response object), then read it back."""
    envelope = F.format_string(
        f'{{"{key}":%d,"prediction_count":%d,"response":%s}}',
        key,
        "prediction_count",
        "response",
    )
    responses.select(envelope).write.text(folder)
    return responses.sparkSession.read.schema(responses.schema).json(folder)
