"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Spans of a clear form (e-mail addresses, IPv4 addresses, card numbers of 16 to
19 digits with a valid Luhn checksum, international phone numbers) always
count.  Weaker forms count only with support: account numbers (IBAN) need their
mod-97 checksum, and shorter card numbers and national phone numbers need a
word nearby that names them.

Offsets are code points, the end exclusive.  Only texts with an ``@`` or at
least two digits, the fewest of any form, are searched at all.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import extended_schema, map_texts
from .textblocks import text_blocks

KINDS = ("email", "ip", "card", "phone", "iban")
THRESHOLD = 0.5
CONTEXT_CHARS = 40

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it, so a long run of digits is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looks ahead only, so another number may start within the words that follow one.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9]))")
#: Characters of an account number by country.
_IBAN_LENGTHS = {code[:2]: int(code[2:]) for code in """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24
    FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21
    LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22
    RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20""".split()}
_NATIONAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_NAMES = {
    "email": re.compile(r"e-?mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"\bcard|visa|master ?card|amex|credit|debit", re.I),
    "phone": re.compile(r"phone|\btel\b|\bcall\b|mobile|\bcell\b|\bfax\b", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
}


class Span(NamedTuple):
    """One find: where it is, how sure it is, and whether its form alone settles it."""

    kind: str
    start: int
    end: int
    score: float
    clear: bool


def luhn(digits: str) -> bool:
    """Whether a number passes the Luhn checksum."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account number passes the mod-97 checksum."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str):
    """Each ``@`` with a domain after it and the longest possible name before it."""
    free = 0
    for found in _DOMAIN.finditer(text):
        before = text[free:found.start()]
        name = len(before) - len(before.rstrip(_LOCAL))
        free = found.end() if name else found.start() + 1
        if name:
            yield found.start() - name, found.end()


def _accounts(text: str):
    """Account numbers that pass their checksum, without the capitals or digits that may follow them.

    Of the places where a number can end, that of its country's length is tried first, then the others from the last.
    """
    free = 0
    for found in _IBAN.finditer(text):
        if found.start() >= free:
            ends = [m.start() for m in re.finditer(" |$", found[1])][::-1]
            codes = sorted(((end, found[1][:end].replace(" ", "")) for end in ends),
                           key=lambda c: len(c[1]) != _IBAN_LENGTHS.get(c[1][:2]))
            end = next((end for end, code in codes if len(code) >= 15 and mod97(code)), None)
            if end:
                free = found.start() + end
                yield found.start(), free


def _proposals(text: str):
    """(kind, start, end, score before context, clear form)"""
    for start, end in _emails(text):
        yield "email", start, end, 0.8, True
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span(), 0.6, True
    for m in _CARD.finditer(text):
        number = _digits(m[0]) if len(m[0]) <= 40 else ""
        if 13 <= len(number) <= 19 and luhn(number):
            yield "card", *m.span(), 0.8 if len(number) >= 16 else 0.3, len(number) >= 16
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span(), 0.7, True
    for m in _NATIONAL_PHONE.finditer(text):
        yield "phone", *m.span(), 0.3, False
    for start, end in _accounts(text):
        yield "iban", start, end, 0.6, False


def find_spans(text: str) -> list[Span]:
    """All confirmed spans of a text, by kind as in KINDS, then start.

    A weaker form that overlaps a clear one is left out.
    """
    spans = []
    for kind, start, end, score, clear in _proposals(text):
        around = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = min(1.0, score + 0.3 * bool(_NAMES[kind].search(around)))
        if clear or score >= THRESHOLD:
            spans.append(Span(kind, start, end, round(score, 2), clear))
    taken = sorted((s.start, s.end) for s in spans if s.clear)
    starts = [a for a, _ in taken]
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else []

    def overlaps(s: Span) -> bool:
        before = int(np.searchsorted(starts, s.end))  # clear spans that start before this one ends
        return before > 0 and reach[before - 1] > s.start

    return sorted((s for s in spans if s.clear or not overlaps(s)), key=lambda s: (KINDS.index(s.kind), s.start, s.end))


def _searched(column: pa.Array):
    """(text, spans) for each row; a text that can't hold personal data isn't decoded and comes as None."""
    for row, data, offsets in text_blocks(column):
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])[offsets]
        signs = np.concatenate([[0], np.cumsum(data == ord("@"))])[offsets]
        for k, worth in enumerate((np.diff(digits) >= 2) | (np.diff(signs) > 0)):
            text = column[row + k].as_py() if worth else None
            yield text, find_spans(text) if worth else []


def detect(documents: DataFrame) -> DataFrame:
    """Add ``pii_spans``, an array of (kind, start, end, score, clear), to every row of ``documents``.

    It is empty for null and empty texts.  A column of that name is replaced.
    """
    documents = documents.drop("pii_spans")
    element = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                         ("score", pa.float64()), ("clear", pa.bool_())])

    def search(batches):
        for batch in batches:
            spans = [[s._asdict() for s in found] for _, found in _searched(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(element))],
                                             names=[*batch.schema.names, "pii_spans"])

    return map_texts(documents, search, extended_schema(
        documents, "pii_spans array<struct<kind: string, start: int, end: int, score: double, clear: boolean>>"))


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets, such as ``<EMAIL>``."""
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            parts += [text[at:s.start], f"<{s.kind.upper()}>"]
        at = max(at, s.end)
    return "".join(parts) + text[at:]


def redact(documents: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` masked."""

    def rewrite(batches):
        for batch in batches:
            column = batch["text"]
            changed = {row: mask(text, found) for row, (text, found) in enumerate(_searched(column)) if found}
            if changed:
                column = pa.array([changed.get(row, value) for row, value in enumerate(column.to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays(
                [column if name == "text" else batch[name] for name in batch.schema.names], names=batch.schema.names)

    return map_texts(documents, rewrite, documents.schema)
