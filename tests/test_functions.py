import random
import sys
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from notelake.functions import dates, numbers, text
from notelake.functions.keys import surrogate_key
from tests.support import make_df, rows_of, settings, utc


def apply_column_function(spark, function, values, data_type="string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(rows_of(df.select("value", function(F.col("value")))))


def test_strip_removes_exactly_unicode_whitespace(spark):
    whitespace = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()]
    values = [
        f"{c}{c}a{c}{c}b{c}{c}" for c in [*whitespace, "\ufeff", "\u200b", "\0"]
    ] + ["", " \t"]
    assert apply_column_function(spark, text.strip, values) == {
        value: value.strip() for value in values
    }


def test_fold_lowercases_decomposes_and_drops_only_combining_marks(spark):
    expected = {
        "NUTRIÇÃO": "nutricao",
        unicodedata.normalize("NFD", "Reflexão"): "reflexao",
        "1º ½ …\xa0": "1o 1⁄2 ... ",
        "Łódź ß": "łodz ß",
        "❤\ufe0f": "❤\ufe0f",
        "℃": "°C",
        "": "",
        None: None,
    }
    assert apply_column_function(spark, text.fold, expected) == expected


def test_date_parsing_accepts_only_valid_zero_padded_dates(spark):
    invalid = [
        "2026-02-29",
        "2026-7-02",
        "20260702",
        "2026-07-02 1",
        "2026-07-02\n",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), "": None, **dict.fromkeys(invalid)}
    assert apply_column_function(spark, dates.real_date, expected) == expected


def test_text_date_key_requires_digits_but_not_a_valid_date(spark):
    expected = {
        "2026-02-30": 20260230,
        "2026-7-02": 2026702,
        "-": None,
        "1" * 19: None,
        "1 ": None,
    }
    assert apply_column_function(spark, dates.text_date_key, expected) == expected


def test_calendar_day_converts_only_valid_in_range_date_keys(spark):
    invalid = [19991231, 20510101, 20260230, 20261301, 20260100, 2026702, 0, 10**17]
    expected = {
        20000101: date(2000, 1, 1),
        20501231: date(2050, 12, 31),
        **dict.fromkeys(invalid),
    }
    assert (
        apply_column_function(spark, dates.calendar_day, expected, "long") == expected
    )


def test_utc_day_ignores_the_session_time_zone(spark):
    expected = {
        utc(2026, 7, 1, 0, 30): date(2026, 7, 1),
        utc(1969, 12, 31, 23): date(1969, 12, 31),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert (
            apply_column_function(spark, dates.utc_day, expected, "timestamp")
            == expected
        )


def test_decimal_comma_is_stricter_than_cast(spark):
    invalid = ["nan", "7d", "1e2", " 80", "80,", "-1", "80,,1", "٨٠", ""]
    expected = {"80,4": 80.4, "80.4": 80.4, "080": 80.0, **dict.fromkeys(invalid)}
    assert apply_column_function(spark, numbers.decimal_comma, expected) == expected


def test_measures_round_half_away_from_zero_despite_floating_point_error(spark):
    expected = {1.005: 1.01, 1.0049999999: 1.01, -2.675: -2.68, 1.00499: 1.0}
    assert (
        apply_column_function(spark, numbers.round_measure, expected, "double")
        == expected
    )


def test_surrogate_key_preserves_column_boundaries_and_propagates_nulls(spark):
    pairs = make_df(
        spark,
        "a string, b string",
        [("ab", "c"), ("a", "bc"), ("", "abc"), ("a", None)],
    )
    *keys, null_key = (
        key for (key,) in rows_of(pairs.select(surrogate_key(pairs.a, pairs.b)))
    )
    assert len(set(keys) - {None}) == 3
    assert null_key is None


def test_exact_product_and_quotient_support_arbitrary_precision(spark):
    rng = random.Random(0)

    def random_digits() -> str:
        return "".join(rng.choices("0099123456789", k=rng.randrange(1, 70)))

    values = [
        "0",
        "0.0",
        "0.3",
        "0.29",
        "010.000",
        "9" * 60,
        "9" * 12,
        "0." + "0" * 59 + "1",
    ]
    values += [f"{random_digits()}.{random_digits()}" for _ in range(100)] + [
        random_digits() for _ in range(50)
    ]
    products = apply_column_function(
        spark, lambda value: numbers.exact_product(value, F.lit(250)), values
    )
    quotients = apply_column_function(
        spark, lambda value: numbers.exact_quotient(value, 60), values
    )
    with localcontext() as ctx:
        ctx.prec, ctx.rounding = 200, ROUND_HALF_UP
        assert products == {
            value: f"{(Decimal(value) * 250).normalize():f}" for value in values
        }
        assert quotients == {value: f"{Decimal(value) / 60:.2f}" for value in values}


def test_short_integer_quantities_match_their_decimal_equivalents(spark):
    values = [*map(str, range(130)), "007", "9" * 11, "9" * 12, "9" * 13]
    for function in (
        lambda value: numbers.exact_product(value, F.lit(1_000_000)),
        lambda value: numbers.exact_quotient(value, 8),
    ):
        decimal_results = apply_column_function(
            spark, function, [f"{value}.0" for value in values]
        )
        assert apply_column_function(spark, function, values) == {
            v: decimal_results[f"{v}.0"] for v in values
        }


def test_fold_matches_unicodedata_for_latin_characters(spark):
    def reference_fold(value: str) -> str:
        decomposed = unicodedata.normalize("NFKD", value.lower())
        return "".join(c for c in decomposed if not unicodedata.combining(c))

    values = [f"É{chr(code_point)}a" for code_point in range(0x400)]
    assert apply_column_function(spark, text.fold, values) == {
        value: reference_fold(value) for value in values
    }


def test_has_content_is_false_only_for_blank_strings(spark):
    values = ["", " \ta", "~a", *map(chr, range(0x3100))]
    assert apply_column_function(spark, text.has_content, values) == {
        v: bool(v.strip()) for v in values
    }
