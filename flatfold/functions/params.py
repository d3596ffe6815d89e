"""Column expressions that read one parameter out of an event's bag.

A bag is an array of (key, value{string_value, int_value, double_value}). Lookups use
``array_position`` on the key array and ``get`` on one slot array, so only the key and
the requested slot are read and the projection stays inside whole-stage codegen.
A map conversion is avoided on purpose: it fails on null or repeated keys that the
caller never asked about.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatfold.config import SESSION_KEYS

BAG = "event_params"

# ASCII white space trimmed around integer text: space, tab, newline, vertical tab,
# form feed, carriage return.
_ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"
_INT_TEXT = "^[+-]?[0-9]+\\z"


def _bag(bag: str | Column) -> Column:
    return F.col(bag) if isinstance(bag, str) else bag


def key_index(key: str, bag: str | Column = BAG) -> Column:
    """0-based index of the first entry with exactly this key; -1 if absent, null for a null bag."""
    return (F.array_position(_bag(bag)["key"], F.lit(key)) - 1).cast("int")


def key_count(key: str, bag: str | Column = BAG) -> Column:
    keys = _bag(bag)["key"]
    return F.size(keys) - F.size(F.array_remove(keys, F.lit(key)))


def _lookup(key: str, slot: str, bag: str | Column, on_duplicate: str) -> Column:
    if on_duplicate not in ("raise", "first"):
        raise ValueError("on_duplicate must be 'raise' or 'first'")
    b = _bag(bag)
    value = F.get(b["value"][slot], key_index(key, b))
    if on_duplicate == "first":
        return value
    return F.when(
        key_count(key, b) > 1,
        F.raise_error(F.lit(f"parameter key '{key}' occurs more than once in one bag")),
    ).otherwise(value)


def param_string(key: str, bag: str | Column = BAG, on_duplicate: str = "raise") -> Column:
    """Text slot of the entry with this key; null when absent or stored in another slot."""
    return _lookup(key, "string_value", bag, on_duplicate)


def param_int(key: str, bag: str | Column = BAG, on_duplicate: str = "raise") -> Column:
    """Integer slot of the entry with this key."""
    return _lookup(key, "int_value", bag, on_duplicate)


def param_double(key: str, bag: str | Column = BAG, on_duplicate: str = "raise") -> Column:
    """Double slot of the entry with this key; NaN stays NaN."""
    return _lookup(key, "double_value", bag, on_duplicate)


def trim_ascii(text: Column) -> Column:
    return F.regexp_replace(text, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")


def is_integer_text(text: Column) -> Column:
    """True when the text, trimmed of ASCII white space, is a sign and ASCII digits within 64 bits."""
    t = trim_ascii(text)
    return F.coalesce(t.rlike(_INT_TEXT) & t.try_cast("bigint").isNotNull(), F.lit(False))


def integer_text_value(text: Column) -> Column:
    """The 64-bit value of integer text, else null."""
    t = trim_ascii(text)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def cast_integer_text(text: Column, on_error: str = "raise", what: str = "value") -> Column:
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    value = integer_text_value(text)
    if on_error == "null":
        return value
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not integer text: "), text)),
    ).otherwise(value)


def param_cast_int(
    key: str, bag: str | Column = BAG, on_error: str = "raise", on_duplicate: str = "raise"
) -> Column:
    """Text slot of the entry with this key, read as a 64-bit integer."""
    return cast_integer_text(param_string(key, bag, on_duplicate), on_error, f"parameter '{key}'")


def param_value(
    key: str, kind: str, bag: str | Column = BAG, on_error: str = "raise", on_duplicate: str = "raise"
) -> Column:
    """Read a key in the way its kind says."""
    if kind == "cast_int_value":
        return param_cast_int(key, bag, on_error, on_duplicate)
    if kind == "string_value":
        return param_string(key, bag, on_duplicate)
    if kind == "int_value":
        return param_int(key, bag, on_duplicate)
    if kind == "double_value":
        return param_double(key, bag, on_duplicate)
    raise ValueError(f"unknown kind {kind!r}")


def session_keys(bag: str | Column = BAG, on_duplicate: str = "first") -> list[Column]:
    """The session id and session number of each event, from the integer slot."""
    return [param_int(k, bag, on_duplicate).alias(k) for k in SESSION_KEYS]


def classify_value(string_value: Column, int_value: Column, double_value: Column) -> Column:
    """Kind of one observed value; the first matching rule wins."""
    return (
        F.when(is_integer_text(string_value), F.lit("cast_int_value"))
        .when(string_value.isNotNull(), F.lit("string_value"))
        .when(int_value.isNotNull(), F.lit("int_value"))
        .when(double_value.isNotNull() & ~F.isnan(double_value), F.lit("double_value"))
    )
