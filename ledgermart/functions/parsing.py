"""Dates and numbers as they are written in delivered files."""

from __future__ import annotations

from ledgermart.functions.money import MONEY

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_YEAR_PATTERN = r"((?!0000)\d{4})"
# The accepted forms: dd-MM-yyyy, dd.MM.yyyy and yyyy-MM-dd.
_DATE_PATTERN = rf"r'^{_WHITESPACE_PATTERN}(?:(\d\d)([-.])(\d\d)\2{_YEAR_PATTERN}|{_YEAR_PATTERN}-(\d\d)-(\d\d)){_WHITESPACE_PATTERN}\z'"
_ISO_DATE_REPLACEMENT = "'$4$5-$3$6-$1$7'"
_NUMBER_PATTERN = r"r'^[ \t]*+[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?[ \t]*+\z'"
_INTEGER_DECIMAL_TYPE = "DECIMAL(20,0)"
# The digits that always fit an integer type.
_SAFE_DIGITS = {"int": 9, "bigint": 18}


def parse_date(text: str) -> str:
    """The real calendar day that ``text`` names in one of the accepted forms, else null."""
    return f"if({text} RLIKE {_DATE_PATTERN}, try_cast(regexp_replace({text}, {_DATE_PATTERN}, {_ISO_DATE_REPLACEMENT}) AS DATE), NULL)"


def is_number(text: str) -> str:
    """Whether ``text`` is decimal notation with an optional sign, point and exponent."""
    return f"({text} RLIKE {_NUMBER_PATTERN})"


def fits(text: str, sql_type: str) -> str:
    """Whether a ``text`` that passes ``is_number`` is within ``sql_type``, and whole if that is an integer type."""
    size = f"abs(try_cast({text} AS DOUBLE))"
    if sql_type == "double":
        return f"({size} < double('Infinity'))"
    # Extreme exponents are settled by size, because a decimal cast would spell out all their zeros.
    if sql_type.upper() == MONEY:
        return f"({size} < 1e14 OR {size} < 1e16 AND try_cast({text} AS {MONEY}) IS NOT NULL)"
    # Rounding changes the significant digits of every number that is not whole.
    rounded = (
        f"string(try_cast(try_cast({text} AS {_INTEGER_DECIMAL_TYPE}) AS {sql_type}))"
    )
    return f"""CASE
        WHEN {text} RLIKE '^[0-9]{{1,{_SAFE_DIGITS[sql_type]}}}([.]0*)?$' THEN true
        WHEN {size} >= 1 AND {size} < 1e20 THEN {_significant_digits(text)} <=> {_significant_digits(rounded)}
        ELSE {_significant_digits(text)} = ''
    END"""


def to_number(text: str, sql_type: str) -> str:
    """The value of a ``text`` that ``fits``: the nearest double, or rounded to the places of a decimal."""
    if sql_type == "double":
        return f"try_cast({text} AS DOUBLE)"
    exact = MONEY if sql_type.upper() == MONEY else _INTEGER_DECIMAL_TYPE
    return f"try_cast(if(abs(try_cast({text} AS DOUBLE)) < 1e-9, 0, try_cast({text} AS {exact})) AS {sql_type})"


def _significant_digits(text: str) -> str:
    return f"btrim(regexp_replace({text}, '[eE].*|[^0-9]', ''), '0')"
