"""Personal data in texts: find it, score it, mask it.

Regular expressions propose spans.  Validators then confirm them: the Luhn
check for cards, mod-97 for bank accounts, number ranges for addresses.  Words
nearby raise or lower a span's score; kinds whose form alone proves little need
such a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.session import ship_library
from pitlake.sources.tables import load

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
SOCIAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIAL = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")

# Letters and digits of an account number by country code, code and check digits included.
IBAN_LENGTH = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO EG GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTH.values())}
# Countries without a prescribed length: all that follows.
IBAN_OPEN = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "social", "dial")
# Score by form and validator alone, and words within reach that raise or lower it.
FORM_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "social": 0.4, "dial": 0.3}
SPEAKS_FOR = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "host", "address", "server"),
    "card": ("card", "visa", "mastercard", "credit", "payment"), "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank"), "social": ("ssn", "social", "security"),
    "dial": ("phone", "tel", "call", "mobile", "fax"),
}
SPEAKS_AGAINST = ("version", "isbn", "order", "invoice", "example")
REACH = 40
LEAST_SCORE = 0.5
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """Checksum of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(s: str) -> str:
    return "".join(filter(str.isdigit, s))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, in time that follows the length of the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost account numbers that do not overlap, each as long as its country prescribes."""
    done = 0
    for m in IBAN.finditer(text):
        start = m.start()
        rest = start >= done and IBAN_REST.get(IBAN_LENGTH.get(m[0][:2]), IBAN_OPEN).match(text, m.end())
        if rest and mod97(text[start : rest.end()].replace(" ", "")):
            done = rest.end()
            yield start, done


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose validator agrees, by kind and start."""
    yield from (("email", a, b) for a, b in emails(text))
    yield from (("ip", *m.span()) for m in IP.finditer(text)
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        yield from (("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    yield from (("iban", a, b) for a, b in accounts(text))
    yield from (("social", *m.span()) for m in SOCIAL.finditer(text))
    yield from (("dial", *m.span()) for m in DIAL.finditer(text))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) in code points, by kind and start.

    Emails, addresses, cards and phones with a country code are always kept.
    Spans of the other kinds need the score and must not overlap one of these.
    """
    out = []
    for kind, start, end in _proposed(text):
        near = set(re.findall(r"[a-z]+", f"{text[max(0, start - REACH) : start]} {text[end : end + REACH]}".lower()))
        score = FORM_SCORE[kind] + 0.3 * any(w in near for w in SPEAKS_FOR[kind]) - 0.2 * any(w in near for w in SPEAKS_AGAINST)
        if kind in BASE_KINDS or score >= LEAST_SCORE and not any(a < end and start < b for k, a, b, _ in out if k in BASE_KINDS):
            out.append((kind, start, end, round(min(1.0, max(0.0, score)), 3)))
    return out


def mask_text(text: str) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_spans(text: Column) -> Column:
    """Array of spans in a text column; null texts have none."""

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t or "")]
                         for t in texts.to_pylist()], kind)

    return spans(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same documents with personal data masked in ``text``; null texts stay null."""
    ship_library(docs.sparkSession)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([t and mask_text(t) for t in texts.to_pylist()], pa.string())

    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def build_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` is the digest of the places of the four kinds that are
    always kept, ``spans`` lists those of all kinds.
    """
    ship_library(spark)
    found = load(spark, base_dir, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))
