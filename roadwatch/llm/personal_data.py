"""Personal data in texts: patterns propose spans, checksums confirm them and
nearby words adjust the score.

Four kinds are reported whenever their pattern and validator agree: ``email``,
``ip`` (parts up to 255), ``card`` (16 to 19 digits passing the Luhn check)
and ``phone`` (``+`` and 8 to 15 digits).  Three more kinds need stronger
proof: ``iban`` (country length and mod-97), ``card_short`` (13 to 15 digits
passing Luhn beside a word about cards) and ``national_id`` (``123-45-6789``
with a valid area, beside a word about identity numbers).
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "card_short", "national_id")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive quantifiers keep every pattern linear on long runs.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_CHAIN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])([0-9]{3})-([0-9]{2})-([0-9]{4})(?![0-9-])")
HAS_DIGIT = re.compile(r"[0-9]")

# Total length of an IBAN per country code (ISO 13616).
IBAN_LENGTH = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22,
    "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27,
    "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24, "SI": 19,
    "SK": 24, "SM": 27, "TR": 26,
}
# Words that make a span of the kind more likely when they stand close to it.
CONTEXT = {
    "email": ("mail", "contact", "write", "reply"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "visa", "credit", "debit", "payment", "amex"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "contact"),
    "iban": ("iban", "bank", "account", "transfer"),
    "national_id": ("ssn", "social", "security", "identity", "taxpayer"),
}
CONTEXT["card_short"] = CONTEXT["card"]
CONTEXT_CHARS = 40
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "card_short": 0.4, "national_id": 0.4}
CONTEXT_BONUS = 0.1
STRONG_BONUS = 0.3  # for kinds that stay below the threshold without context
THRESHOLD = 0.5


def luhn_valid(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97_valid(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str):
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield "email", start, free
        at = text.find("@", free)


def _ips(text: str):
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", m.start(), m.end()


def _cards(text: str):
    for m in DIGIT_CHAIN.finditer(text):
        if m.end() - m.start() < 13:
            continue
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn_valid(digits):
            yield "card" if len(digits) >= 16 else "card_short", m.start(), m.end()


def _phones(text: str):
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", m.start(), m.end()


def _ibans(text: str):
    for m in IBAN_START.finditer(text):
        length, end, found = IBAN_LENGTH.get(m[0][:2], 0), m.start(), ""
        while len(found) < length and end < len(text):
            c = text[end]
            if "0" <= c <= "9" or "A" <= c <= "Z":
                found += c
            elif c != " " or text[end - 1] == " ":
                break
            end += 1
        if length and len(found) == length and not text[end:end + 1].isalnum() and mod97_valid(found):
            yield "iban", m.start(), end


def _national_ids(text: str):
    for m in NATIONAL_ID.finditer(text):
        if m[1] not in ("000", "666") and m[1] < "900" and m[2] != "00" and m[3] != "0000":
            yield "national_id", m.start(), m.end()


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    known = any(w.startswith(CONTEXT[kind]) for w in re.findall(r"[a-z]+", near.lower()))
    bonus = STRONG_BONUS if PRIOR[kind] < THRESHOLD else CONTEXT_BONUS
    return round(PRIOR[kind] + bonus * known, 3)


def spans_in(text: str | None) -> list[dict]:
    """Every span of ``text``, by kind in the order of ``KINDS``, then start.
    Offsets count code points; ``end`` is exclusive."""
    if not text:
        return []
    found = list(_emails(text)) if "@" in text else []
    if HAS_DIGIT.search(text):
        for finder in (_ips, _cards, _phones, _ibans, _national_ids):
            found += finder(text)
    scored = [{"kind": k, "start": s, "end": e, "score": _score(text, k, s, e)} for k, s, e in found]
    scored = [s for s in scored if s["kind"] in BASE_KINDS or s["score"] >= THRESHOLD]
    return sorted(scored, key=lambda s: (KINDS.index(s["kind"]), s["start"]))


def _spans(text: pd.Series) -> pd.Series:
    return text.map(spans_in)


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with a column ``name`` of personal-data spans.

    A null or empty text has no spans.  Rows, repeated ones included, are
    independent of each other; no data moves between them.
    """
    return docs.withColumn(name, F.pandas_udf(_spans, SPAN)(F.col(text)))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and a digest of the personal data in every document.

    ``base_sha256`` hashes ``kind:start:end`` of the four plain kinds, comma
    joined; ``spans`` lists all kinds the same way, and ``scores`` their
    scores in that order.
    """
    found = find_personal_data(docs.select("doc_id", "text")).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [count_of(kind) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.transform("spans", lambda s: s["score"]).alias("scores"))
