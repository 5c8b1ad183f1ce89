"""Detect and mask PII using regexes, checksum validation and context scoring. Runs entirely in the JVM."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    forall,
    format_string,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from ledgermart.llm.expressions import let, replace_spans, running_sums

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2

_RANKED_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Candidates are the leftmost, non-overlapping matches of the Java regex ``pattern``. Those that pass ``confirm``
    get the base ``score``, which a nearby ``context`` keyword raises and a ``counter_context`` keyword lowers.
    ``needs`` is a character class used to prefilter texts, so every match must contain one of its characters.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    context: Sequence[str] = ()
    counter_context: Sequence[str] = ()
    needs: str = "0-9"


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends with a valid Luhn check digit."""

    def luhn_term(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), luhn_term), lit(0), lambda a, b: a + b
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check uppercase alphanumerics against ISO 7064 MOD 97-10, after moving the first four characters to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        with_digit = remainder * 10 + F.ascii(character) - ord("0")
        return (
            when(character <= "9", with_digit).otherwise(
                remainder * 100 + F.ascii(character) - ord("A") + 10
            )
            % 97
        )

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    compact = replace(match, lit(" "))
    return let(
        compact,
        lambda account: length(account).between(15, 34) & passes_mod_97(account),
    )


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
    "телефон",
)
_REFERENCE_WORDS = ("order", "invoice", "serial", "tracking", "isbn")

# Possessive quantifiers and leading assertions keep matching linear and avoid stack overflows on very long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        context=("email", "e-mail", "mail", "contact", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.7,
        confirm=_is_ip,
        context=("ip", "address", "host", "server", "client"),
        counter_context=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        score=0.8,
        confirm=_is_card,
        context=(
            "card",
            "visa",
            "mastercard",
            "amex",
            "kreditkarte",
            "carte",
            "tarjeta",
            "карта",
        ),
        counter_context=_REFERENCE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        confirm=_is_phone,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        score=0.8,
        confirm=_is_iban,
        context=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        score=0.3,
        confirm=_is_social_security_number,
        context=("ssn", "social security"),
        counter_context=_REFERENCE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        score=0.3,
        context=_PHONE_WORDS,
        counter_context=_REFERENCE_WORDS,
    ),
)


def find_personal_data(
    documents: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add or replace the ``spans`` column with the PII detected in each document. Requires no shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` from ``min_score``
    to 1. Spans are sorted by start, then by the order of ``recognizers``; different kinds may overlap.
    Null or empty texts have no spans. At the default ``min_score``, email and IP addresses, cards, international
    phone numbers and IBANs are detected regardless of context; the other kinds require a context keyword.
    """
    text_col = col(text)
    ranked = concat(
        *(
            _find_spans(text_col, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    chars = "".join(sorted({recognizer.needs for recognizer in recognizers}))
    ranked = when(text_col.rlike(f"[{chars}]"), sort_array(ranked)).otherwise(
        array().cast(_RANKED_SPANS_SCHEMA)
    )
    filtered = F.filter(ranked, lambda span: span["score"] >= min_score)
    spans = transform(
        filtered,
        lambda span: struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "score"))
        ),
    )
    return documents.withColumn("spans", spans)


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``<EMAIL>``."""
    masked = replace_spans(
        col(text), col("spans"), lambda span: format_string("<%S>", span["kind"])
    )
    return documents.withColumn(text, masked)


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find one recognizer's spans. Spark regexes report no offsets, so derive them from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            nearby = concat_ws(
                " ",
                right(gaps[i], lit(CONTEXT_CHARS)),
                left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )
            fields = (
                end - length(matches[i]),
                lit(rank),
                end,
                lit(recognizer.kind),
                _score_match(recognizer, nearby),
            )
            return when(recognizer.confirm(matches[i]), struct(*fields))

        ends = running_sums(
            transform(matches, lambda match, i: length(gaps[i]) + length(match))
        )
        return F.filter(
            transform(ends, build_span), lambda span: span.isNotNull()
        ).cast(_RANKED_SPANS_SCHEMA)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(
            array().cast(_RANKED_SPANS_SCHEMA)
        )

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score_match(recognizer: Recognizer, nearby: Column) -> Column:
    score = lit(recognizer.score)
    for keywords, delta in (recognizer.context, CONTEXT_BONUS), (
        recognizer.counter_context,
        -CONTEXT_PENALTY,
    ):
        if keywords:
            score += when(
                nearby.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, keywords))})\b"),
                delta,
            ).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 4)
