"""Lossless JSON parsing and serialization that preserve key order, nulls and number literals.

Spark's own JSON round trips sort keys, drop nulls or turn ``1.10`` into ``1.1``. A migration must
not change fields outside its mapping, so stored documents go through these functions instead.
"""

import json
import re
import uuid
from dataclasses import dataclass

# The standard encoder cannot write a raw token. Numbers are encoded as strings wrapped in this
# sentinel, which no stored text contains, and are unquoted afterwards.
_NUMBER_SENTINEL = uuid.uuid4().hex
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CONTAINER_BY_BRACKET = {"[": list, "{": dict}
_CLOSING_BRACKETS = {list: "]", dict: "}"}


@dataclass(slots=True)
class Number:
    """A JSON number that preserves its original literal."""

    literal: str


JsonValue = dict | list | str | Number | bool | None

JSON_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    Number: "number",
    bool: "boolean",
    type(None): "null",
}


class _Reader(json.JSONDecoder):
    def __init__(self) -> None:
        super().__init__(
            parse_int=Number, parse_float=Number, parse_constant=self._refuse
        )

    def __reduce__(self) -> tuple:
        """Rebuild the decoder in each task, because its internal scanner cannot be pickled."""
        return _Reader, ()

    @staticmethod
    def _refuse(token: str) -> None:
        raise ValueError(f"{token} is not JSON")


class _Writer(json.JSONEncoder):
    def __init__(self, sort_keys: bool) -> None:
        super().__init__(
            ensure_ascii=False,
            check_circular=False,
            separators=(",", ":"),
            sort_keys=sort_keys,
        )

    def default(self, number: Number) -> str:
        return f"{_NUMBER_SENTINEL}{number.literal}{_NUMBER_SENTINEL}"


_READER = _Reader()
_WRITERS = {sort_keys: _Writer(sort_keys) for sort_keys in (False, True)}


def parse(text: str) -> JsonValue:
    """Parse one strict JSON value, nested to any depth, or raise ``ValueError``."""
    try:
        return _READER.decode(text)
    except RecursionError:
        return parse_without_recursion(text)


def stored_form(value: JsonValue, sort_keys: bool = False) -> str:
    """Serialize ``value`` as compact JSON, using only the required escapes."""
    if isinstance(value, Number):
        return value.literal
    try:
        text = _WRITERS[sort_keys].encode(value)
    except RecursionError:
        text = write_without_recursion(value, sort_keys)
    if _NUMBER_SENTINEL in text:
        text = text.replace(f'"{_NUMBER_SENTINEL}', "").replace(
            f'{_NUMBER_SENTINEL}"', ""
        )
    return escape_surrogates(text)


def parse_without_recursion(text: str) -> JsonValue:
    """Parse JSON iteratively, as a slower fallback for ``parse``.

    Containers are tracked on an explicit stack, and only scalars are passed to the decoder.
    """
    stack, pos = [[]], 0

    def peek() -> str:
        nonlocal pos
        pos = _WHITESPACE.match(text, pos).end()
        return text[pos : pos + 1]

    def expect(token: str) -> int:
        if peek() != token:
            raise ValueError(f"expected {token or 'the end'} at offset {pos}")
        return pos

    while True:
        if isinstance(parent := stack[-1], dict):
            key, pos = _READER.raw_decode(text, expect('"'))
            pos = expect(":") + 1
        container = _CONTAINER_BY_BRACKET.get(peek())
        value, pos = (
            (container(), pos + 1) if container else _READER.raw_decode(text, pos)
        )
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        if container:
            stack.append(value)
        while len(stack) > 1 and peek() == _CLOSING_BRACKETS[type(stack[-1])]:
            stack.pop()
            pos += 1
        if len(stack) == 1:
            expect("")
            return stack[0][0]
        if stack[-1] is not value:
            pos = expect(",") + 1


def write_without_recursion(value: JsonValue, sort_keys: bool = False) -> str:
    """Serialize JSON iteratively, as a slower fallback for deeply nested values.

    The stack holds pending values and tuples of already serialized text.
    """
    encode = _WRITERS[sort_keys].encode
    parts = []
    stack = [value]
    while stack:
        match item := stack.pop():
            case tuple():
                parts += item
            case Number():
                parts.append(item.literal)
            case list() if item:
                stack.append(("]",))
                for i in reversed(range(len(item))):
                    stack += [item[i], ("," if i else "[",)]
            case dict() if item:
                stack.append(("}",))
                for i, key in reversed(
                    list(enumerate(sorted(item) if sort_keys else item))
                ):
                    stack += [item[key], ("," if i else "{", encode(key), ":")]
            case _:
                parts.append(encode(item))
    return "".join(parts)


def escape_surrogates(text: str) -> str:
    """Escape unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode("utf-8", "backslashreplace").decode()


def get_string(fields: dict | None, key: str) -> str | None:
    """Return the value for ``key`` if it is a string, otherwise None."""
    value = fields.get(key) if fields else None
    return escape_surrogates(value) if isinstance(value, str) else None
