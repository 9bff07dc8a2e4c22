"""Column expressions that apply the ``values.convert`` rules to VARIANT columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    ltrim,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    right,
    schema_of_variant,
    substring,
    to_json,
    try_variant_get,
    when,
    zeroifnull,
)

from typeshift.functions.values import Kind

_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[-+.\deE]*)'
# 10**32 is a multiple of 2**32, so only this many digits before the decimal point affect an int32.
_WRAPPED_DIGITS = 32


def as_fields(value: Column) -> Column:
    """Cast a variant to a map of its fields, or to null if it is not an object."""
    return value.try_cast("map<string,variant>")


def get_string(fields: Column, key: str) -> Column:
    """Return the value for ``key`` if it is a string, otherwise null."""
    return when(schema_of_variant(fields[key]) == "STRING", fields[key].cast("string"))


def quote_numbers(json: Column) -> Column:
    """Quote each number in JSON text, preserving its literal as a string."""
    return regexp_replace(json, _STRING_OR_NUMBER, '"$1$2"')


def unwrap_scalar(value: Column) -> Column:
    """Unwrap any single-element arrays and return the string, number or boolean, otherwise null."""
    json = to_json(value)
    depth = length(json) - length(ltrim(json, lit("[")))
    first = try_variant_get(
        value, concat(lit("$"), repeat(lit("[0]"), depth)), "variant"
    )
    is_singleton = length(json) == length(to_json(first)) + 2 * depth
    return when(is_singleton & ~substring(json, depth + 1, 1).isin("{", "n"), first)


def converted(scalar: Column, text: Column, kind: Kind) -> Column:
    """Convert an ``unwrap_scalar`` result to a scalar ``kind``, returning null on failure.

    ``text`` is the string representation of ``scalar``.
    """
    if kind is Kind.STRING:
        return text
    if kind is Kind.BOOLEAN:
        return lower(text) == "true"
    source_type = schema_of_variant(scalar)
    parsed_int = when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))
    return when(source_type == "STRING", parsed_int).when(
        source_type != "BOOLEAN", _truncate_to_int32(text)
    )


def _truncate_to_int32(literal: Column) -> Column:
    """Truncate toward zero and wrap to 32 bits, shifting the decimal point by the exponent."""
    integer_part, fraction, exponent = (
        regexp_extract(literal, pattern, 1)
        for pattern in (r"(\d+)", r"\.(\d+)", "[eE](.+)")
    )
    digits = concat(integer_part, fraction, lit("0" * _WRAPPED_DIGITS))
    point_pos = length(integer_part) + zeroifnull(exponent.try_cast("double"))
    integer_digits = left(
        digits, least(greatest(point_pos, lit(0)), length(digits)).cast("int")
    )
    sign = when(literal.startswith("-"), "-0").otherwise("0")
    value = concat(sign, right(integer_digits, lit(_WRAPPED_DIGITS))).cast(
        "decimal(36)"
    )
    return (pmod(value + 2**31, 2**32) - 2**31).cast("int")
