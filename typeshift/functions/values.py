"""Value kinds, and the rules for parsing constants and converting stored values.

Spark's casts are too lenient for this: they read ``'yes'`` as true and ``' 7 '`` as 7.
"""

import re
from datetime import datetime, timezone
from enum import Enum

from typeshift.errors import MappingError
from typeshift.functions.jsontext import JsonValue, Number, parse

_INTEGER = re.compile(r"([+-]?)0*([0-9]{1,10})")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9][-+:.,0-9]*Z?)?")
_INT_BITS = 32
_INT_LIMIT = 2 ** (_INT_BITS - 1)


class Kind(str, Enum):
    """The data type of a value. The first four also name the value columns of a property row."""

    STRING = "string_value"
    BOOLEAN = "boolean_value"
    INTEGER = "integer_value"
    DATE = "date_value"
    OBJECT = "json_value"
    LIST = "list_of_string_value"


PROPERTY_KINDS = (Kind.STRING, Kind.BOOLEAN, Kind.INTEGER, Kind.DATE)
FIELD_KINDS = (Kind.STRING, Kind.BOOLEAN, Kind.INTEGER, Kind.OBJECT, Kind.LIST)
_CONTAINERS = (Kind.OBJECT, Kind.LIST)
_PASSTHROUGH_TYPES = {
    Kind.STRING: str,
    Kind.BOOLEAN: bool,
    Kind.OBJECT: dict,
    Kind.LIST: list,
}


def parse_kind(name: str, allowed: tuple[Kind, ...]) -> Kind:
    """Parse a case-insensitive kind name, raising ``MappingError`` if it is not in ``allowed``."""
    if name.lower() not in allowed:
        raise MappingError(f"kind {name.lower()!r} is not one of {', '.join(allowed)}")
    return Kind(name.lower())


def is_blank(text: str) -> bool:
    """Return whether ``text`` has no character above U+0020."""
    return max(text, default=" ") <= " "


def parse_constant(text: str, kind: Kind) -> str | bool | int | datetime | dict | list:
    """Parse a mapping constant as ``kind``, or raise ``MappingError``."""
    try:
        if kind is Kind.DATE:
            return _parse_timestamp(text)
        if kind is Kind.INTEGER:
            return _parse_integer(text)
        return convert(parse(text) if kind in _CONTAINERS else text, kind)
    except (OverflowError, ValueError):
        raise MappingError(f"{text!r} is not a valid {kind.value}") from None


def convert(value: JsonValue, kind: Kind) -> JsonValue:
    """Convert a stored value to ``kind``, or raise ``ValueError``.

    For scalar kinds, single-element arrays are unwrapped first. Converting null always fails.
    """
    while isinstance(value, list) and len(value) == 1 and kind not in _CONTAINERS:
        value = value[0]
    if type(value) is _PASSTHROUGH_TYPES.get(kind):
        return value
    match kind, value:
        case Kind.STRING, Number():
            return value.literal
        case Kind.STRING, bool():
            return "true" if value else "false"
        case Kind.INTEGER, str():
            return Number(str(_parse_integer(value)))
        case Kind.INTEGER, Number():
            return Number(str(_truncate_to_int32(value.literal)))
        case Kind.BOOLEAN, str():
            return value.lower() == "true"
        case Kind.BOOLEAN, Number():
            return False
    raise ValueError(f"cannot convert to {kind.value}")


def _parse_integer(text: str) -> int:
    match = _INTEGER.fullmatch(text)
    if not match or not -_INT_LIMIT <= (value := int(match[1] + match[2])) < _INT_LIMIT:
        raise ValueError("not a 32-bit integer")
    return value


def _truncate_to_int32(literal: str) -> int:
    """Truncate a number toward zero and wrap it to 32 bits, without expanding a huge exponent.

    10**32 is a multiple of 2**32, so only the last 32 digits before the decimal point matter.
    """
    mantissa, _, exponent = literal.lower().partition("e")
    integer_part, _, fraction = mantissa.lstrip("-").partition(".")
    point_pos = max(len(integer_part) + int(exponent or 0), 0)
    digits = (integer_part + fraction + "0" * _INT_BITS)[:point_pos][-_INT_BITS:]
    value = int(digits or 0) * (-1 if literal.startswith("-") else 1)
    return (value + _INT_LIMIT) % (2 * _INT_LIMIT) - _INT_LIMIT


def _parse_timestamp(text: str) -> datetime:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS`` or ISO 8601, normalizing times with an offset to UTC."""
    if not _DATE.fullmatch(text):
        raise ValueError("not a date")
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )
