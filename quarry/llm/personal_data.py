"""Personal data in texts: expressions propose spans, checksums confirm them, words nearby adjust their scores."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed: how sure a span is by itself, and words that make it surer.
KINDS = {
    "email": (0.9, "mail email contact write"),
    "ip": (0.6, "ip address host server login"),
    "card": (0.8, "card visa mastercard credit debit payment"),
    "phone": (0.7, "phone tel telephone call mobile cell fax whatsapp"),
    "iban": (0.8, "iban account bank transfer konto compte cuenta"),
    "local_phone": (0.3, "phone tel telephone call mobile cell fax whatsapp"),
    "social_security": (0.3, "ssn social security taxpayer"),
}
#: What such a word adds, how many characters away it may stand, and the score from which a span is reported.
NEARBY, DISTANCE, LEAST = 0.2, 40, 0.5

_ORDER = {kind: k for k, kind in enumerate(KINDS)}
_WORDS = {kind: re.compile(r"(?<![a-z])(?:" + "|".join(words.split()) + r")(?![a-z])") for kind, (_, words) in KINDS.items()}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+")
_SOCIAL = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number's check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield start, free


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checksum are right.

    Each expression reads the text once, whatever it holds: runs of digits are
    taken whole and never tried again from their middle.
    """
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for found in _DOTTED.finditer(text):
        parts = found[0].split(".")
        if len(parts) == 4 and all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in parts):
            yield "ip", *found.span()
    for found in _DIGITS.finditer(text):
        start, end = found.span()
        digits = _digits(found[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", start, end
        elif 7 <= len(digits) <= 12 and text[max(0, start - 1) : start] not in ("+", "."):
            kind = "social_security" if _SOCIAL.fullmatch(found[0]) else "local_phone"
            yield kind, start, end
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 10 <= len(_digits(found[0])) <= 15:
                yield "phone", *found.span()
    for found in _IBAN.finditer(text):
        start, end = found.span()
        while end - start >= 15 and not text[max(0, start - 1) : start].isalnum():  # words in capitals may follow the number
            if not text[end : end + 1].isalnum() and mod97(text[start:end].replace(" ", "")):
                yield "iban", start, end
                break
            end = text.rfind(" ", start, end)


def spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, first character, end (exclusive) and score of each span, by start and then kind.

    Spans of different kinds may overlap, but local phone and social security
    numbers are reported only where nothing surer stands.
    """
    found = []
    for kind, start, end in _proposed(text or ""):
        score = KINDS[kind][0]
        if _WORDS[kind].search(f"{text[max(0, start - DISTANCE):start]} {text[end:end + DISTANCE]}".lower()):
            score += NEARBY if score >= LEAST else 2 * NEARBY
        if score >= LEAST:
            found.append((kind, start, end, round(min(score, 1.0), 2)))
    sure = [(start, end) for kind, start, end, _ in found if KINDS[kind][0] >= LEAST]
    found = [s for s in found if KINDS[s[0]][0] >= LEAST or not any(s[1] < end and start < s[2] for start, end in sure)]
    return sorted(found, key=lambda s: (s[1], _ORDER[s[0]]))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end, score) for each row of ``docs``.

    Places count characters from 0.  A null or empty text has no spans; rows
    that repeat, or have no doc_id, are read like any other; other columns are
    not read.  Each text is read alone, so nothing is shuffled.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long,score:double>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in spans(text.as_py())] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets; of overlapping spans the first gives its name."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, done = [], 0
            for kind, start, end, _ in spans(text):
                if start >= done:
                    parts += [text[done:start], f"[{kind}]"]
                done = max(done, end)
            out.append(text if text is None else "".join(parts) + text[done:])
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", mask("text"))
