"""Numeric expressions for ratios, rounding, clipping and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    call_function,
    coalesce,
    cos,
    format_string,
    greatest,
    lit,
    nullif,
    radians,
    rint,
    sin,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0


def clip_fill(value: Column, lower_bound: int) -> Column:
    """Clip integers or decimals to `lower_bound` and fill nulls with it, preserving the type."""
    return greatest(value, lit(lower_bound).cast("smallint"))


def package_volume(length: Column, height: Column, width: Column) -> Column:
    """Return the exact volume, or null if any dimension is null."""
    return length * height * width


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def safe_percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return try_divide(part * 100, total)


def exact_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int = 2
) -> Column:
    """Divide non-negative integers or decimals, rounding half up to a decimal; null if undefined.

    Uses integer division to avoid the double rounding caused by dividing and then rounding.
    """
    scale_factor = 10**scale
    scaled_numerator = numerator.cast("decimal(28,4)") * (2 * scale_factor)
    quotient = call_function(
        "div", scaled_numerator + denominator, nullif(denominator * 2, lit(0))
    )
    return (quotient.cast("decimal(20,0)") / scale_factor).cast(
        f"decimal({precision},{scale})"
    )


def round_metric(value: Column, scale: int) -> Column:
    """Round a double as NumPy does: scale it, round half to even, and scale it back."""
    return rint(value * 10**scale) / 10**scale


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance between points given in degrees; null if any input is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(sin(radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def plain_decimal(value: Column) -> Column:
    """Format a double below 10^20 as its shortest round-trip string, without an exponent."""
    candidates = [format_string(f"%.{digits - 1}e", value) for digits in (15, 16, 17)]
    shortest = coalesce(
        *(when(text.try_cast("double") == value, text) for text in candidates)
    )
    decimal_value = shortest.try_cast("decimal(38, 18)")
    return coalesce(
        call_function("format_number", decimal_value, lit("0." + "#" * 18)), shortest
    )
