"""Detect and mask personally identifiable information (PII).

Candidate spans are found by regular expression, validated by a checksum or range rule, and scored
using the surrounding context words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from ipaddress import IPv6Address
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pitlake.llm.batches import with_computed_columns

MIN_SCORE = 0.5
_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CUE_BONUS, _DOUBT_PENALTY = 0.3, 0.2
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT_OR_AT = re.compile("[0-9@]")
# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order pedido serial sku tracking version".split()
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """A PII detection rule. ``confirm`` returns the length of a match's valid prefix, or 0."""

    kind: str
    pattern: str
    confirm: Callable[[str], int]
    score: float
    cues: str


def passes_luhn(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def passes_mod_11(cpf: str) -> bool:
    """Validate the two check digits of a Brazilian taxpayer number (CPF)."""
    digits = _extract_digits(cpf)

    def compute_check_digit(position: int) -> int:
        return (
            sum(digits[i] * (position + 1 - i) for i in range(position)) * 10 % 11 % 10
        )

    return len(set(digits)) > 1 and digits[9:] == [
        compute_check_digit(9),
        compute_check_digit(10),
    ]


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in address.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        return bool(IPv6Address(address)) and len(re.findall("[^:]+", address)) >= 3
    except ValueError:
        return False


def _has_phone_length(number: str) -> bool:
    return 9 <= len(_extract_digits(number)) <= 15


def _is_valid_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_full_match_validator(
    predicate: Callable[[str], bool],
) -> Callable[[str], int]:
    return lambda match: len(match) * predicate(match)


def _valid_iban_length(match: str) -> int:
    """Return the length of the valid IBAN prefix, or 0 if there is none.

    The pattern can over-match into following capitals or digits, so trailing groups are dropped
    until the checksum passes.
    """
    while match and not passes_mod_97(match):
        match = match.rpartition(" ")[0]
    return len(match)


_CARD_CONTEXT_WORDS = (
    "amex card carte cartão credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call celular fax mobile phone tel telefon telefone teléfono téléphone whatsapp"
)
_IP_CONTEXT_WORDS = "address client host ip login server"

# High-confidence formats that meet the default minimum score in any context. The email pattern
# also consumes words without a domain, which keeps matching linear in the text length.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        _make_full_match_validator(lambda match: "@" in match),
        0.9,
        "contact contato correo courriel email kontakt mail",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        _make_full_match_validator(_is_ipv4),
        0.7,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        _make_full_match_validator(passes_luhn),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_full_match_validator(_has_phone_length),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
)
# Additional formats, plus card and phone numbers adjacent to other numbers. A base score of 0.3
# needs a context word to meet the default minimum score.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _valid_iban_length,
        0.8,
        "account bank compte conta cuenta iban konto",
    ),
    Recognizer(
        "pan",
        r"\b(?=([2-6](?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3}))\b)",
        _make_full_match_validator(passes_luhn),
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "cpf",
        r"\b[0-9]{3}(?:\.[0-9]{3}){2}-[0-9]{2}\b",
        _make_full_match_validator(passes_mod_11),
        0.7,
        "cpf",
    ),
    Recognizer(
        "cpf",
        r"\b[0-9]{11}\b",
        _make_full_match_validator(passes_mod_11),
        0.3,
        "cpf contribuinte",
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _make_full_match_validator(_is_valid_ssn),
        0.3,
        "security social ssn",
    ),
    Recognizer(
        "tel",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,5}[ .-][0-9]{4}\b",
        _make_full_match_validator(_has_phone_length),
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "tel",
        r"\b[0-9]{2,5}(?:[ .-]?[0-9]){4,13}\b",
        _make_full_match_validator(_has_phone_length),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "host",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        _make_full_match_validator(_is_ipv6),
        0.6,
        _IP_CONTEXT_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)
KINDS = tuple(
    dict.fromkeys(
        recognizer.kind for recognizer in BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS
    )
)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``personal_data`` and ``masked_text``, where PII is replaced by tags like ``[EMAIL]``.

    ``personal_data`` holds structs of ``kind``, ``start``, ``end`` and ``score``, sorted by
    ``KINDS`` order and then by start. Offsets are in code points, and ``end`` is exclusive.

    Each text is scanned in full, independently and in linear time, so duplicate rows get identical
    results and other columns have no effect. Null and empty texts have no spans and are returned
    unchanged. Empty input produces empty output.
    """

    def detect_and_mask(texts: pa.Array) -> Iterable[list]:
        raw_texts = texts.to_pylist()
        spans_per_text = [find_pii_spans(text or "", min_score) for text in raw_texts]
        return spans_per_text, [
            text and mask_spans(text, spans)
            for text, spans in zip(raw_texts, spans_per_text)
        ]

    return with_computed_columns(
        docs,
        detect_and_mask,
        "personal_data array<struct<kind:string,start:int,end:int,score:double>>, "
        "masked_text string",
    )


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return spans scoring at least ``min_score``, except extended matches already fully covered."""
    if not _DIGIT_OR_AT.search(text):
        return []
    spans, covered = [], bytearray(len(text))
    for recognizer in BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS:
        for span in _find_validated_spans(text, recognizer):
            is_eligible = span.kind in BASE_KINDS or 0 in covered[span.start : span.end]
            if is_eligible and span.score >= min_score:
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with ``[KIND]`` tags, merging overlaps under the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_validated_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    for match in re.finditer(recognizer.pattern, text):
        # A capture group inside a lookahead lets a pattern match overlapping spans.
        group = match.lastindex or 0
        if length := recognizer.confirm(match[group]):
            start = match.start(group)
            end = match.start(group) + length
            yield Span(
                recognizer.kind, start, end, _score_match(text, start, end, recognizer)
            )


def _score_match(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    before = text[max(start - _CONTEXT_BEFORE, 0) : start]
    after = text[end : end + _CONTEXT_AFTER]
    context_words = set(_LETTERS.findall(f"{before} {after}".lower()))
    bonus = _CUE_BONUS * bool(context_words.intersection(recognizer.cues.split()))
    penalty = _DOUBT_PENALTY * bool(context_words & _NEGATIVE_CONTEXT_WORDS)
    return round(min(recognizer.score + bonus - penalty, 1.0), 2)
