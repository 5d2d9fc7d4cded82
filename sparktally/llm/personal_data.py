"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Every kind has a prior score. Words such as "card" or "phone" close to a span raise it, and a
span is reported when its score reaches ``REPORTED``. E-mail and IP addresses, payment cards
of 16 to 19 digits and international phone numbers always reach it; shorter card numbers
and phone numbers without a country code need such a word, an IBAN only its checksum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans are listed; the first four are reported without any context.
KINDS = ("email", "ip", "card", "phone", "iban", "short_card", "local_phone")
ALWAYS = KINDS[:4]
REPORTED = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

LOCAL = r"[A-Za-z0-9._%+-]"
# A run is tried only at its first character: when that fails, so does every later start in the same run.
EMAIL = re.compile(rf"(?<!{LOCAL}){LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_HERE = re.compile(rf"{LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+A-Za-z])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z])")
NOT_DIGIT = re.compile(r"[^0-9]")
CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write)"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|credit|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|cell)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|transfer)\b"),
}
CONTEXT["short_card"], CONTEXT["local_phone"] = CONTEXT["card"], CONTEXT["phone"]
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "short_card": 0.3, "local_phone": 0.3}


def luhn(digits: str) -> bool:
    """Whether the digits end in their Luhn check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN's check digits are right."""
    code = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while text.find("@", at) >= 0:
        found = EMAIL_HERE.match(text, at) or EMAIL.search(text, at)
        if not found:
            return
        yield found.span()
        at = found.end()


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of digits that pass their kind's test, without regard to context."""
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        n = len(m[0]) if len(m[0]) < 13 else len(digits := NOT_DIGIT.sub("", m[0]))
        if 13 <= n <= 19 and luhn(digits):
            yield "card" if n >= 16 else "short_card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if len(m[0].replace(" ", "")) <= 34 and mod97(m[0]):
            yield "iban", *m.span()
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of every reported span, by kind as in ``KINDS`` and then start.

    Offsets count code points, the end is exclusive. Null and empty texts have no spans. A
    span of the kinds that depend on context or on an IBAN checksum is left out where it
    overlaps one of the other kinds.
    """
    text = text or ""
    proposed = [("email", *span) for span in _emails(text)]
    if re.search("[0-9]", text):
        proposed += _numbers(text)
    spans, taken = [], []
    for kind, start, end in sorted(proposed, key=lambda s: (KINDS.index(s[0]), s[1])):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = PRIOR[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near))
        if kind in ALWAYS or score >= REPORTED and not any(start < e and s < end for s, e in taken):
            spans.append((kind, start, end, min(score, 1.0)))
            taken.append((start, end))
    return spans


def mask(text: str | None) -> str | None:
    """The text with every reported span replaced by its kind, such as ``<EMAIL>``."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def personal_spans(text: Column) -> Column:
    """The reported spans of a text column, as an array of structs."""
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t)] for t in texts], dtype=object)

    return F.pandas_udf(spans, SPANS)(text)


def masked(text: Column) -> Column:
    """A text column with personal data masked; null texts stay null."""
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([mask(t) for t in texts], dtype=object)

    return F.pandas_udf(clean, "string")(text)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``, repeated rows included."""
    return docs.select(F.col(id_col).alias("doc_id"), personal_spans(F.col(text_col)).alias("spans"))
