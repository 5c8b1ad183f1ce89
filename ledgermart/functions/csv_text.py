"""SQL expressions for decoding, parsing and formatting CSV lines."""

from __future__ import annotations

import codecs
from string import ascii_lowercase, ascii_uppercase

from ledgermart.functions.sql import literal

BOM = f"X'{codecs.BOM_UTF8.hex()}'"
# The only byte that Windows-1251 leaves undefined.
CP1251_UNDEFINED_BYTE = "X'98'"

_HIGH_BYTES = bytes(range(0x80, 0x100))
# An escaped quote ("") is parsed as the end of one quoted segment and the start of the next, whose opening quote is kept.
_QUOTED_SEGMENT_PATTERN = '"[^"]*+"?'
_UNQUOTE_PATTERN = r'(?:\A"|\G("))([^"]*+)"?'
_UNQUOTE_PER_LINE_PATTERN = r'(?:(?<![^\n])"|\G("))([^"\n]*+)"?'


def strip_bom(line: str) -> str:
    return f"if(startswith({line}, {BOM}), substring({line}, {len(codecs.BOM_UTF8) + 1}), {line})"


def strip_carriage_return(line: str) -> str:
    return (
        f"if(endswith({line}, X'0D'), substring({line}, 1, length({line}) - 1), {line})"
    )


def decode_bytes(line: str, encoding: str) -> str:
    """Decode bytes to a string, where ``encoding`` evaluates to 'utf-8', 'cp1251' or 'latin1'.

    Spark only supports Windows-1251 with a legacy setting, so it is decoded as Latin-1 and then translated.
    """
    latin1_text = f"decode({line}, 'ISO-8859-1')"
    latin1_chars, cp1251_chars = (
        literal(_HIGH_BYTES.decode(codec, "replace")) for codec in ("latin1", "cp1251")
    )
    return f"""CASE {encoding}
        WHEN 'utf-8' THEN string({line})
        WHEN 'cp1251' THEN translate({latin1_text}, {latin1_chars}, {cp1251_chars})
        ELSE {latin1_text}
    END"""


def split_line(text: str, separator: str, multiline: bool = False) -> str:
    """Split a CSV record into fields, returning empty fields as empty strings.

    A quoted field extends to its closing quote or the end of the record; a doubled quote inside it is an escape.
    Fields are joined with newlines and unquoted in one regex pass, unless the record is ``multiline`` and may
    itself contain newlines. Records without quotes, the common case, use a plain split.
    """
    raw_fields = f"regexp_extract_all('{separator}' || {text}, r'{separator}((?:{_QUOTED_SEGMENT_PATTERN})*+[^{separator}]*+)', 1)"
    if multiline:
        unquoted = f"transform({raw_fields}, field -> regexp_replace(field, r'{_UNQUOTE_PATTERN}', '$1$2'))"
    else:
        unquoted = rf"split(regexp_replace(array_join({raw_fields}, '\n'), r'{_UNQUOTE_PER_LINE_PATTERN}', '$1$2'), '\n', -1)"
    return (
        f"""if(contains({text}, '"'), {unquoted}, split({text}, '{separator}', -1))"""
    )


def has_unclosed_quote(text: str, separator: str) -> str:
    """Check whether a line ends in an unterminated quoted field."""
    closed_segments = '(?:"[^"]*+")*+'
    field_pattern = f'{closed_segments}(?:[^"{separator}][^{separator}]*+)?'
    return rf"""({text} RLIKE r'\A(?:{field_pattern}{separator})*+{closed_segments}"[^"]*+\z')"""


def lower_case(text: str) -> str:
    """Lowercase ``text``, with an ASCII fast path because ``lower`` takes seconds to load Unicode tables."""
    ascii_lowered = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(length({text}) = octet_length({text}), {ascii_lowered}, lower({text}))"


def quote_field(text: str) -> str:
    """Format ``text`` as a CSV field, quoting it only if it is empty or contains a comma, quote or line break."""
    return f"""if({text} RLIKE r'\\A\\z|[,"\\r\\n]', '"' || replace({text}, '"', '""') || '"', {text})"""
