"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum verifies them, and
context words raise or lower their scores. Documents are read once, with no shuffle. Every pattern
runs in linear time, even on very long runs of digits or letters.

Null and empty texts have no spans. Each input row, including duplicates, produces one output row.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.llm.tasks import map_texts

CONTEXT_CHARS = 48
"""Number of characters on each side of a span to search for context words."""

CONTEXT_WEIGHT = 0.3
"""Amount added to a score for supporting context words, or subtracted for opposing ones."""

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": "double"}
)
_LETTERS = re.compile(r"[^\W\d_]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_DIGITS = "0123456789"


class Span(NamedTuple):
    """A PII match from `start` (inclusive) to `end` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    A text is searched only if it contains a character from `needs`. Matches are leftmost and
    non-overlapping. A match rejected by `confirm` is dropped without trying a shorter one. Valid
    matches start at `confidence` and are reported if their context-adjusted score is at least
    `min_score`.
    """

    kind: str
    pattern: str
    needs: str
    confidence: float
    confirm: Callable[[str], bool] = bool
    supporting: str = ""
    opposing: str = ""
    min_score: float = 0.0
    leading_run: str = ""
    """Character class repeated at the start of the pattern. Each run of it is tried only once."""

    def spans(self, text: str) -> Iterator[Span]:
        if not any(character in text for character in self.needs):
            return
        for match in self._matches(text):
            if (
                self.confirm(match[0])
                and (score := self._score(match)) >= self.min_score
            ):
                yield Span(self.kind, *match.span(), score)

    def _matches(self, text: str) -> Iterator[re.Match]:
        regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.leading_run}){self.pattern}")
            if self.leading_run
            else regex
        )
        position = 0
        while match := regex.match(text, position) or search_regex.search(
            text, position
        ):
            yield match
            position = match.end()

    def _score(self, match: re.Match) -> float:
        text, (start, end) = match.string, match.span()
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_LETTERS.findall(context.lower()))
        supported = not words.isdisjoint(self.supporting.split())
        opposed = not words.isdisjoint(self.opposing.split())
        return round(
            min(max(self.confidence + CONTEXT_WEIGHT * (supported - opposed), 0), 1), 6
        )


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether the text has a valid IBAN length and passes the mod-97 checksum."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Return whether a nine-digit US ABA routing number passes the 3-7-1 checksum."""
    weighted = zip(_extract_digits(text), (3, 7, 1) * 3, strict=True)
    return sum(digit * weight for digit, weight in weighted) % 10 == 0


def is_social_security_number(text: str) -> bool:
    """Return whether the SSN area, group and serial numbers are in valid ranges."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(text: str) -> bool:
    """Return whether every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Return whether the text is an IPv6 address with 3+ groups, to exclude code like `a::b`."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_phone_number(text: str) -> bool:
    """Return whether the text has 9 to 15 digits."""
    return 9 <= len(_extract_digits(text)) <= 15


def _extract_digits(text: str) -> list[int]:
    return list(map(int, _NOT_DIGITS.sub("", text)))


_PHONE_WORDS = "phone telephone tel call mobile cell fax telefon téléphone teléfono"
_NETWORK_WORDS = "ip address host server client login"
_COMMERCE_WORDS = "order invoice isbn sku serial tracking"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        needs="@",
        confidence=0.8,
        supporting="email mail contact write courriel correo",
        opposing="git ssh scp",
        leading_run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGITS,
        confidence=0.6,
        confirm=is_ipv4,
        supporting=_NETWORK_WORDS,
        opposing="version release build section",
        leading_run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs=_DIGITS,
        confidence=0.7,
        confirm=is_card_number,
        supporting="card credit debit visa mastercard amex karte carte tarjeta",
        opposing=_COMMERCE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        confidence=0.6,
        confirm=is_phone_number,
        supporting=_PHONE_WORDS,
        opposing=_COMMERCE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        needs=_DIGITS,
        confidence=0.8,
        confirm=is_iban,
        supporting="iban account bank transfer konto compte cuenta",
        opposing=_COMMERCE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        needs=":",
        confidence=0.6,
        confirm=is_ipv6,
        supporting=_NETWORK_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="-",
        confidence=0.5,
        confirm=is_social_security_number,
        supporting="ssn social security taxpayer",
        opposing=_COMMERCE_WORDS,
        min_score=0.5,
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        needs=_DIGITS,
        confidence=0.5,
        supporting=_PHONE_WORDS,
        opposing=_COMMERCE_WORDS,
        min_score=0.5,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        needs=_DIGITS,
        confidence=0.3,
        confirm=is_routing_number,
        supporting="routing aba bank wire",
        opposing=_COMMERCE_WORDS,
        min_score=0.5,
    ),
)


def find_pii(
    documents: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Add a `spans` column of PII matches, ordered by recognizer and then by position.

    Spans of different kinds may overlap.
    """

    def detect_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [_find_spans(text, recognizers) for text in texts],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return documents.withColumn(
        "spans", map_texts(documents.sparkSession, detect_batch, _SPANS_SCHEMA)
    )


def redact_pii(
    documents: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace spans in `text` scoring at least `min_score` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and labelled with the first span's kind. Null text becomes empty.
    """

    def redact(text: str) -> str:
        spans = (
            span for span in _find_spans(text, recognizers) if span.score >= min_score
        )
        parts, last_end = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= last_end:
                parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
            last_end = max(last_end, span.end)
        return "".join([*parts, text[last_end:]])

    def redact_batch(texts: list[str]) -> pa.Array:
        return pa.array(map(redact, texts), pa.string())

    return documents.withColumn(
        "text", map_texts(documents.sparkSession, redact_batch, "string")
    )


def _find_spans(text: str, recognizers: Sequence[Recognizer]) -> list[Span]:
    return [span for recognizer in recognizers for span in recognizer.spans(text)]
