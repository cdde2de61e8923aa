"""SQL expression builders for means, ratios and binning. Arguments and results are SQL expressions."""

# Every integer below this limit is exactly representable as a double.
MAX_EXACT_DOUBLE_INT = 2**53
BILLION = 10**9
_MANTISSA = 2**52


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or null when the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def f1_score(true_positives: str, predicted_count: str, actual_count: str) -> str:
    """Return the harmonic mean of precision and recall, or 0 for a class with no predicted or actual rows."""
    return ratio_or_zero(
        f"2 * ({true_positives})", f"({predicted_count}) + ({actual_count})"
    )


def exact_mean(total: str, count: str, decimals: int = 2) -> str:
    """Return the mean of a decimal total, such that equal fractions produce identical doubles.

    Ranking compares means for equality. Dividing two integers rounds only once, whereas summing doubles
    depends on row order. Totals too large to be exact as doubles fall back to decimal division.
    """
    minor_units = f"({total}) * {10**decimals}"
    return (
        f"IF(abs({minor_units}) < {MAX_EXACT_DOUBLE_INT}, {ratio(minor_units, f'({count}) * {10**decimals}')},"
        f" double(try_divide({total}, {count})))"
    )


def stable_weighted_mean(value: str, weight: str) -> str:
    """Return an aggregate for the weighted mean of doubles.

    Integer and fractional parts are summed separately, so large values do not cost the fractions their precision.
    """
    weighted_sum = (
        f"sum(rint({value}) * {weight}) + sum(({value} - rint({value})) * {weight})"
    )
    return ratio(weighted_sum, f"sum({weight}) FILTER (WHERE {value} IS NOT NULL)")


def to_sortable_double(number: str) -> str:
    """Encode an integer from 0 to 10^18 as a unique, order-preserving double, for sketches that store doubles."""
    return (
        f"(({number}) % {_MANTISSA} + {_MANTISSA}) * pow(4, ({number}) div {_MANTISSA})"
    )


def from_sortable_double(encoded: str) -> str:
    """Decode a double produced by :func:`to_sortable_double` back to its integer."""
    exponent = f"floor((log2({encoded} / {_MANTISSA}) + 0.5) / 2)"
    return f"bigint({encoded} / pow(4, {exponent})) + ({exponent} - 1) * {_MANTISSA}"


def to_minor_units(amount: str, decimals: int = 2) -> str:
    """Convert an amount with at most ``decimals`` decimal places to integer minor units, such as cents.

    Up to 14 digits, rounding a double is exact and cheaper than decimal multiplication.
    """
    rounded = f"rint(double({amount}) * {10**decimals})"
    exact = f"({amount}) * {10**decimals}"
    return f"IF(abs({amount}) < {10**14 // 10**decimals}, bigint({rounded}), bigint({exact}))"


def to_major_units(minor_units: str, precision: int, decimals: int = 2) -> str:
    """Convert minor units back to a decimal amount. Inverse of :func:`to_minor_units`."""
    return (
        f"CAST(({minor_units}) * 1E-{decimals}BD AS DECIMAL({precision}, {decimals}))"
    )


def split_sum(value: str) -> tuple[str, str]:
    """Return two aggregates that sum 64-bit integers without overflow: one for billions, one for the remainder.

    Together they are several times faster than a decimal sum.
    """
    return f"sum(({value}) div {BILLION})", f"sum(({value}) % {BILLION})"


def combine_split_sum(billions: str, remainder: str) -> str:
    """Combine the two parts of a :func:`split_sum` into one decimal."""
    return f"CAST({billions} AS DECIMAL(19, 0)) * {BILLION} + {remainder}"


def money_sum(cents: str, precision: int = 28) -> str:
    """Return an aggregate for the exact sum of amounts given in cents, as a decimal."""
    return to_major_units(combine_split_sum(*split_sum(cents)), precision)


def equal_width_bin(value: str, low: int, high: int, n_bins: int) -> str:
    """Return the zero-based bin index of an integer among ``n_bins`` equal-width bins from ``low`` to ``high``.

    Bins are right-inclusive, and the first also includes ``low``. The arithmetic is exact for all 64-bit values.
    """
    span = max(high - low, 1)
    sql_type = "BIGINT" if span * n_bins < 2**63 else "DECIMAL(20, 0)"
    offset = f"CAST({value} AS {sql_type}) - ({low})"
    return f"IF({value} IS NULL, NULL, int(greatest((({offset}) * {n_bins} - 1) div {span}, 0)))"
