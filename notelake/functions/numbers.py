"""Parsing and exact arithmetic for user-entered numbers, and rounding for published measures."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with an optional fractional part. The dot is a decimal point, so '10.000' is ten.
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Arbitrary-precision arithmetic splits decimal strings into limbs of this many digits. A limb can
# be multiplied by up to a million without overflowing a long.
LIMB_DIGITS = 12
LIMB_BASE = 10**LIMB_DIGITS

# A decimal string and its integer multiplier.
Term = tuple[Column, Column | int]


def number(text: Column) -> Column:
    """Parse an unsigned decimal. Anything else is null, even if a cast accepts it ('nan', '7d')."""
    return F.when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double"))


def normalize_decimal_separator(text: Column) -> Column:
    """Replace decimal commas with dots."""
    return F.replace(text, F.lit(","), F.lit("."))


def decimal_comma(text: Column) -> Column:
    """Parse a number that uses either a comma or a dot as its decimal separator."""
    return number(normalize_decimal_separator(text))


def _split_decimal_part(quantity: Column, part: int) -> Column:
    return F.split_part(quantity, F.lit("."), F.lit(part))


def _padded_width(*digits: Column) -> Column:
    """Return the smallest multiple of `LIMB_DIGITS` greater than the longest input's length."""
    max_length = F.array_max(F.array(*map(F.length, digits)))
    return max_length + LIMB_DIGITS - max_length % LIMB_DIGITS


def _split_into_limbs(digits: Column) -> Column:
    limbs = F.regexp_extract_all(digits, F.lit(f".{{{LIMB_DIGITS}}}"), 0)
    return limbs.cast("array<long>")


def _fold_with_carry(
    limbs: Column, step: Callable[[Column, Column, Column], tuple]
) -> Column:
    """Reduce limbs to a (`carry`, `digits`) struct, calling `step(carry, digits, limb)` on each."""

    def make_state(carry: Column, digits: Column) -> Column:
        return F.struct(carry.cast("long").alias("carry"), digits.alias("digits"))

    return F.aggregate(
        limbs,
        make_state(F.lit(0), F.lit("")),
        lambda acc, limb: make_state(*step(acc["carry"], acc["digits"], limb)),
    )


def _divmod(value: Column, divisor: int) -> tuple[Column, Column]:
    remainder = F.pmod(value, F.lit(divisor))
    return F.call_function("div", value - remainder, F.lit(divisor)), remainder


def _written(limb: Column) -> Column:
    return F.lpad(limb.cast("string"), LIMB_DIGITS, "0")


def _insert_decimal_point(digits: Column, scale: Column | int) -> Column:
    decimal_text = F.overlay(digits, F.lit("."), F.length(digits) - scale + 1, 0)
    return F.regexp_replace(decimal_text, r"\A0+(?=[0-9])", "")


def _weighted_sum(terms: Sequence[Term]) -> tuple[Column, Column]:
    """Return the sum as (`carry`, `digits`), and its scale. A negative sum has a negative carry."""
    integer_width = (
        _padded_width(*(_split_decimal_part(quantity, 1) for quantity, _ in terms))
        + LIMB_DIGITS
    )
    scale = _padded_width(*(_split_decimal_part(quantity, 2) for quantity, _ in terms))

    def multiply_limbs(quantity: Column, factor: Column | int) -> Column:
        aligned = F.lpad(_split_decimal_part(quantity, 1), integer_width, "0"), F.rpad(
            _split_decimal_part(quantity, 2), scale, "0"
        )
        return F.transform(
            _split_into_limbs(F.concat(*aligned)), lambda limb: limb * factor
        )

    def propagate_carry(
        carry: Column, digits: Column, limb: Column
    ) -> tuple[Column, Column]:
        carry, remainder = _divmod(carry + limb, LIMB_BASE)
        return carry, F.concat(_written(remainder), digits)

    limb_sums = reduce(
        lambda a, b: F.zip_with(a, b, lambda x, y: x + y),
        starmap(multiply_limbs, terms),
    )
    return _fold_with_carry(F.reverse(limb_sums), propagate_carry), scale


def _is_single_limb(quantity: Column) -> Column:
    """Check whether the quantity is an integer small enough for exact arithmetic on a long."""
    return (F.octet_length(quantity) <= LIMB_DIGITS) & ~quantity.contains(".")


def exact_product(quantity: Column, factor: Column) -> Column:
    """Multiply a decimal string by an integer, stripping redundant zeros and any trailing dot."""
    product, scale = _weighted_sum([(quantity, factor)])
    multi_limb_result = F.rtrim(
        F.rtrim(_insert_decimal_point(product["digits"], scale), F.lit("0")), F.lit(".")
    )
    single_limb_result = (quantity.try_cast("long") * factor).cast("string")
    return F.when(_is_single_limb(quantity), single_limb_result).otherwise(
        multi_limb_result
    )


def exact_quotient(quantity: Column, divisor: int) -> Column:
    """Divide a decimal string by an integer and format to two decimal places, rounding half up."""

    def divide_limb(
        carry: Column, digits: Column, limb: Column
    ) -> tuple[Column, Column]:
        quotient_limb, remainder = _divmod(carry * LIMB_BASE + limb, divisor)
        return remainder, F.concat(digits, _written(quotient_limb))

    adjusted_dividend, scale = _weighted_sum([(quantity, 1), (F.lit("0.005"), divisor)])
    quotient = _fold_with_carry(
        _split_into_limbs(adjusted_dividend["digits"]), divide_limb
    )["digits"]
    multi_limb_result = F.regexp_extract(
        _insert_decimal_point(quotient, scale), r"\A[0-9]+\...", 0
    )
    hundredths, _ = _divmod(quantity.try_cast("long") * 200 + divisor, 2 * divisor)
    integer_part, fractional_part = (
        part.cast("string") for part in _divmod(hundredths, 100)
    )
    single_limb_result = F.concat(
        integer_part, F.lit("."), F.lpad(fractional_part, 2, "0")
    )
    return F.when(_is_single_limb(quantity), single_limb_result).otherwise(
        multi_limb_result
    )


def weighted_sum_exceeds(left: Sequence[Term], right: Sequence[Term]) -> Column:
    """Check whether the weighted sum of `left` is greater than that of `right`.

    Compare as doubles when that is safe, and fall back to exact arithmetic otherwise.
    """
    left_sum, right_sum = (
        sum(q.cast("double") * factor for q, factor in side) for side in (left, right)
    )
    can_use_doubles = (left_sum + right_sum).between(1e-300, 1e300) & (
        F.abs(left_sum - right_sum) > 1e-9 * right_sum
    )
    difference, _ = _weighted_sum(
        [*right, *((quantity, -factor) for quantity, factor in left)]
    )
    return F.when(can_use_doubles, left_sum > right_sum).otherwise(
        difference["carry"] < 0
    )


def exact_sort_key(quantity: Column) -> Column:
    """Build a struct that sorts decimal strings numerically. Its `text` field holds the value."""
    text = F.regexp_replace(quantity, r"\A0+(?=[0-9])", "")
    return F.struct(
        F.length(_split_decimal_part(text, 1)).alias("magnitude"), text.alias("text")
    )


def round_measure(value: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero.

    Rounding to six places first removes floating-point summation error, which varies with
    partitioning and would otherwise make ties round nondeterministically.
    """
    return F.round(F.round(value, 6), 2)
