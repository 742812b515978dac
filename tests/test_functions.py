"""Tests comparing column expressions with Python's exact arithmetic, parsers and hashes."""

import hashlib
import itertools
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from presslake.functions import strict_json, text, times
from presslake.functions.columns import increment_counter
from presslake.functions.english import stem
from presslake.functions.hashing import content_hash, title_hash
from presslake.functions.ratios import half_away, half_even
from presslake.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    STRING_ARRAY,
    struct_type,
)
from tests.support.compare import assert_rows_equal


def evaluate(spark, values, expression, data_type="string"):
    """Load the values into column ``x`` and return the expression's result for each row."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    "rounding, rule", [(half_away, ROUND_HALF_UP), (half_even, ROUND_HALF_EVEN)]
)
def test_ratio_rounding_matches_decimal_arithmetic(spark, rounding, rule):
    dividends = [None, -201, -1, 0, 1, 3, 201, 1005 * 10**12 + 1, 2**63 - 1]
    divisors = [None, -8, 0, 2, 8, 200, 800, 10**15]
    pairs = list(itertools.product(dividends, divisors))

    def divide_and_round(dividend, divisor, factor, step):
        if dividend is not None and divisor:
            return (Decimal(dividend * factor) / divisor).quantize(Decimal(step), rule)

    result_df = spark.createDataFrame(pairs, "a bigint, b bigint").select(
        rounding.ratio("a", "b", 2),
        rounding.percent("a", "b", 2),
        rounding.whole("a", "b"),
    )
    for pair, (ratio, percent, whole) in zip(pairs, result_df.collect(), strict=True):
        assert whole == divide_and_round(*pair, 1, "1")
        if whole is None:
            assert ratio is None and percent is None
        else:
            assert ratio == float(divide_and_round(*pair, 1, "0.01"))
            assert percent == float(divide_and_round(*pair, 100, "0.01"))


def test_increment_counter_returns_null_only_when_both_inputs_are_null(spark):
    df = spark.createDataFrame(
        [(1, 2), (None, 2), (1, None), (None, None)], "a int, b int"
    )
    assert [row[0] for row in df.select(increment_counter("a", "b")).collect()] == [
        3,
        2,
        1,
        None,
    ]


def parse_json_texts(spark, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return strict_json.with_json_object(df, "text", "doc")


def test_strict_json_accepts_only_single_valid_object(spark):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"a": "]}"}']
    # Synthetic inputs that are deliberately invalid.
    invalid = [
        None,
        "",
        "{",
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}}',
        '{"a": 1},2',
        "{}]",
    ]
    invalid += [
        "{},0]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        "[{}]",
    ]
    invalid += ["null", "42", '"{}"', "{a: 1}", "{} // comment"]
    parsed_df = parse_json_texts(spark, valid + invalid).filter("doc IS NOT NULL")
    assert [row.text for row in parsed_df.select("text").collect()] == valid


@pytest.mark.parametrize(
    "data_type, expected",
    [
        (
            BIGINT,
            {"5": 5, "-0": 0, "2147483648": 2**31, "9223372036854775807": 2**63 - 1},
        ),
        (INT, {"5": 5, "-0": 0}),
        (STRING, {'"5"': "5", '""': ""}),
        (BOOLEAN, {"true": True}),
        (STRING_ARRAY, {'["a", 1, null]': ["a", None, None]}),
        (struct_type(b=INT, c=STRING), {'{"b": 1, "c": 2}': (1, None)}),
    ],
)
def test_get_json_field_returns_null_on_type_mismatch(spark, data_type, expected):
    values = [
        "5",
        "-0",
        "5.0",
        "5e0",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ]
    values += ['"5"', '""', "true", "null", '["a", 1, null]', '{"b": 1, "c": 2}']
    parsed_df = parse_json_texts(
        spark, [f'{{"in": {{"a": {value}}}}}' for value in values]
    )
    rows = parsed_df.select(
        strict_json.get_json_field("doc", "in.a", data_type)
    ).collect()
    assert {
        value: row[0] for value, row in zip(values, rows) if row[0] is not None
    } == expected


def test_get_json_field_reads_any_number_as_double(spark):
    parsed_df = parse_json_texts(
        spark, [f'{{"a": {value}}}' for value in ("1", "1.5", "1e2", '"1"', "true")]
    )
    rows = parsed_df.select(strict_json.get_json_field("doc", "a", DOUBLE)).collect()
    assert [row[0] for row in rows] == [1.0, 1.5, 100.0, None, None]


TEXTS = [
    "",
    "AI-driven AI's ai_ai 📰ai📰 bai aib ai2 éai ai雲 𝒜ai",
    "İai İSTANBUL ΟΔΟΣ.Α Straße",
    "a aa a aaa aa a\n\ta",
    "word " * 20_000,
]


def test_tokenize_words_extracts_alphanumeric_tokens(spark):
    expected = [text.split_words(value) for value in TEXTS]
    assert evaluate(spark, [*TEXTS, None], text.tokenize_words("x")) == [*expected, []]


def test_count_occurrences_matches_whole_words_only(spark):
    terms = text.split_words("ai a word İstanbul ΟΔΟΣ")
    expected = [
        sum(word in terms for word in text.split_words(value)) for value in TEXTS
    ]
    assert evaluate(spark, [*TEXTS, None], text.count_occurrences("x", terms)) == [
        *expected,
        0,
    ]


def test_word_counts_distinguish_words_with_common_prefix(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, body string")
    expected = [
        (row_id, *word_count)
        for row_id, value in enumerate(TEXTS)
        for word_count in Counter(text.split_words(value)).items()
    ]
    assert_rows_equal(text.with_word_counts(df, "body"), expected)


def test_title_hash_ignores_only_case_and_surrounding_whitespace(spark):
    titles = ["a É", "\N{NO-BREAK SPACE}\tA é\r\n\N{IDEOGRAPHIC SPACE}", "a  é", None]
    digest = hashlib.sha256("a é".encode()).hexdigest()
    base_hash, padded_hash, double_space_hash, null_hash = evaluate(
        spark, titles, title_hash("x")
    )
    assert base_hash == padded_hash == digest != double_space_hash
    assert null_hash is None


def test_content_hash_takes_abs_of_min_int_without_overflow(spark):
    hashes = evaluate(
        spark, ["polygenelubricants", "", None], content_hash("x", lit(None))
    )
    assert int(hashes[0], 36) == 2**31
    assert hashes[1:] == ["0", None]


def test_stem_matches_published_examples(spark):
    examples = """
        caresses:caress ponies:poni caress:caress cats:cat feed:feed agreed:agre plastered:plaster
        bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop
        falling:fall hissing:hiss failing:fail filing:file happy:happi sky:sky relational:relat
        conditional:condit rational:ration digitizer:digit operator:oper hopefulness:hope
        electrical:electr goodness:good allowance:allow replacement:replac adoption:adopt
        probate:probat rate:rate cease:ceas controlling:control roll:roll generalizations:gener
        oscillators:oscil technology:technolog technologies:technolog innovative:innov
        innovations:innov ai:ai cafés:cafés 2020s:2020s
    """
    words, stems = zip(*(example.split(":") for example in examples.split()))
    assert evaluate(spark, words, stem("x")) == list(stems)


def test_stem_handles_very_long_words(spark):
    long_stem = "ab" * 20_000
    assert evaluate(spark, [f"{long_stem}ations", f"{long_stem}ing"], stem("x")) == [
        long_stem,
        long_stem,
    ]


def test_add_months_clamps_to_month_end():
    assert times.add_months(datetime(2024, 3, 31, 5), -1) == datetime(2024, 2, 29, 5)
    assert times.add_months(datetime(2025, 1, 15), -13) == datetime(2023, 12, 15)


def test_parse_iso_timestamp_converts_to_utc(spark):
    # 02:30 on this date falls in the DST gap of the session time zone.
    texts = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00Z",
        "2025-03-09T04:30:00.0+02:00",
        "soon",
    ]
    expected = [datetime(2025, 3, 9, 2, 30)] * 3 + [None]
    assert evaluate(spark, texts, times.parse_iso_timestamp("x")) == expected


def test_from_epoch_millis_supports_years_1970_to_9999(spark):
    millis = [-1, 0, 253402300799999, 253402300800000, 2**63 - 1]
    expected = [
        None,
        datetime(1970, 1, 1),
        datetime.max.replace(microsecond=999000),
        None,
        None,
    ]
    assert evaluate(spark, millis, times.from_epoch_millis("x"), "bigint") == expected
