"""Synthetic annotated sentences for training the span model when no labelled data is available.

In the templates, `#` is a digit, `%` a hexadecimal digit, `~` a letter, and `!` the Luhn check digit of the
preceding digits. No value is taken from a real person.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.functions.reuse import with_pushdown_barrier
from goalcast.llm.expressions import nested_literal, named_struct
from goalcast.llm.pii_patterns import extract_digits, luhn_remainder

DEFAULT_EXAMPLE_COUNT = 6_000

_NEUTRAL_PREFIXES = ["", "~~~~ ~~ ", "~~~ ~~~~~, ", "~~~~~.\n"]
_SUFFIXES = ["", ".", ", ~~~ ~~~~", " ~~~~ ~~~", ".\n~~~~", "!"]
_REFERENCE_PREFIXES = [
    "order ",
    "Invoice no. ",
    "tracking number ",
    "serial: ",
    "item id ",
    "ref ",
]

# Each entry is (PII kind or None for a hard negative, value formats, possible prefixes).
_EXAMPLE_TEMPLATES = [
    (
        "email",
        [
            "~~~.~~##@~~~~#.example.com",
            "~~~~ [at] example [dot] org",
            "~~~(at)~~~~.net",
            "~~~~ at example dot com",
        ],
        ["mail ", "write to ", "Contact: ", *_NEUTRAL_PREFIXES],
    ),
    (
        "email",
        ["~~~~ at example.com", "~~~.~~~~ at ~~~~.example.org"],
        ["mail ", "write to ", "Contact: "],
    ),
    (
        "ip",
        [
            "1##.##.#.1##",
            "10.1##.##.#",
            "1##[.]##[.]#[.]##",
            "2001:db8:%%%%::%%%",
            "fe80:%%:%%%%:%:%%%:%%%%:%%:%%%%",
        ],
        ["client ", "IP address ", "from host ", *_NEUTRAL_PREFIXES],
    ),
    (
        "card",
        [
            "4##############!",
            "5### #### #### ###!",
            "4###-####-####-###!",
            "37## ###### ####!",
            "37############!",
        ],
        ["card ", "Visa: ", "my card number is ", *_NEUTRAL_PREFIXES],
    ),
    # A mistyped card number fails the Luhn check but still leaks most of the real number.
    (
        "card",
        ["################", "#### #### #### ####"],
        ["card ", "Mastercard ", *_NEUTRAL_PREFIXES],
    ),
    (
        "phone",
        [
            "(###) 555-####",
            "###-555-####",
            "+1 (###) 555-####",
            "+44 ## #### ####",
            "0### #######",
            "0#.##.##.##.##",
        ],
        ["call ", "Tel: ", "reach me on ", *_NEUTRAL_PREFIXES],
    ),
    ("phone", ["555-####", "###555####"], ["call ", "phone: ", "fax ", "mobile "]),
    (
        None,
        [
            "################",
            "#### #### #### ####",
            "###-###-####",
            "0#########",
            "############",
        ],
        _REFERENCE_PREFIXES,
    ),
    (None, ["#.#.#.###", "1#.#.##.#"], ["version ", "build "]),
    (
        None,
        [
            "3##.###.4##.###",
            "1#:##:##",
            "20##-0#-1#",
            "1#/0#/19##",
            "0#.0#.20##",
            "19##-20##",
        ],
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        ["1#######", "3.#########", "1# ### ###", "16###########", "978-#-###-#####-#"],
        ["total ", *_NEUTRAL_PREFIXES],
    ),
    (
        None,
        ["%%a########f%%%%%%%%b##############e%%%", "c################d%%%%%%%%%%%"],
        ['key = "', *_NEUTRAL_PREFIXES],
    ),
    (
        None,
        ["~~~~ at example.com", "~~~~~@#.#.#", "~~~~ at #.##", "~~~ @ #.##"],
        ["visit ", *_NEUTRAL_PREFIXES],
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = DEFAULT_EXAMPLE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and `spans` (kind, start, end). Each text contains one PII value or hard negative."""

    def sample(salt: str, choices: Column, position: Column | int = 0) -> Column:
        return choices[
            F.pmod(
                F.xxhash64("id", F.lit(seed), F.lit(salt), F.lit(position)),
                F.size(choices),
            ).cast("int")
        ]

    def render_template(salt: str, formats: Column) -> Column:
        alphabets = {"#": "0123456789", "%": "0123456789abcdef", "~": "aeilnorstu"}
        alphabet_map = nested_literal(
            {symbol: list(chars) for symbol, chars in alphabets.items()},
            "map<string, array<string>>",
        )
        symbols = F.split(sample(salt, formats), "")
        characters = F.transform(
            symbols,
            lambda symbol, i: F.coalesce(
                sample(salt, alphabet_map[symbol], i + 1), symbol
            ),
        )
        return F.array_join(characters, "")

    templates = [
        {"kind": kind, "formats": formats, "openings": prefixes}
        for kind, formats, prefixes in _EXAMPLE_TEMPLATES
    ]
    template_schema = (
        "array<struct<kind: string, formats: array<string>, openings: array<string>>>"
    )
    check_digit = (
        10 - luhn_remainder(F.concat(extract_digits(F.col("value")), F.lit("0")))
    ) % 10
    start = F.length("opening")
    span = named_struct(
        kind=F.col("family.kind"), start=start, end=start + F.length("value")
    )
    return (
        spark.range(count)
        .withColumn(
            "family",
            with_pushdown_barrier(
                sample("family", nested_literal(templates, template_schema))
            ),
        )
        .withColumn(
            "opening",
            with_pushdown_barrier(render_template("opening", F.col("family.openings"))),
        )
        .withColumn(
            "value",
            with_pushdown_barrier(render_template("value", F.col("family.formats"))),
        )
        .withColumn("value", F.replace("value", F.lit("!"), check_digit.cast("string")))
        .withColumn(
            "text",
            with_pushdown_barrier(
                F.concat(
                    "opening", "value", render_template("ending", F.lit(_SUFFIXES))
                )
            ),
        )
        .select(
            "text",
            F.filter(
                F.array(span), lambda annotation: annotation["kind"].isNotNull()
            ).alias("spans"),
        )
    )
