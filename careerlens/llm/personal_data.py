"""Personal data in texts: patterns propose, checksums confirm, nearby words decide the rest.

Each kind has a pattern.  A validator confirms what it proposes: the range of address parts, the
count of digits, the Luhn checksum of card numbers or the mod-97 checksum of bank accounts.  Some
shapes, such as a long run of hex digits, are no proof on their own; they only count when a word
like "token" stands shortly before them.  All of it is Spark expressions, so texts never leave the
JVM.

Patterns repeat possessively and start only where a run of their characters starts, which changes
no match but keeps the search linear on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A span is reported from this score on.  Nearby words add CONTEXT_GAIN.
MIN_SCORE = 0.6
CONTEXT_GAIN = 0.3
CONTEXT_CHARS = 40

# A part may be all zeros, so nothing needs to follow them; the pattern of addresses brings a digit.
_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid_card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _valid_account(text: Column) -> Column:
    """Mod-97 of the account number with its first four characters moved to the end."""
    plain = F.regexp_replace(text, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(left: Column, at: Column) -> Column:
        code = F.ascii(F.substr(moved, at, F.lit(1)))
        return F.when(code < 65, (left * 10 + code - 48) % 97).otherwise((left * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str  # every match contains a match of this; it spares most texts the full search
    valid: Callable[[Column], Column]
    score: float = 0.9
    context: str = ""


BASE_KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda m: F.lit(True), context="mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         lambda m: m.rlike(rf"\A{_PART}(?:\.{_PART}){{3}}\z"), context=r"\bip\b|host|address"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", "[0-9][0-9 -]{11}", _valid_card, context="card|visa|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), context="phone|call|tel|fax"),
]
FURTHER_KINDS = [
    Kind("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2}", _valid_account, context="iban|account|bank"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]",
         lambda m: ~m.rlike(r"\A(?:000|666|9)|-00-|0000\z"), 0.4, r"\bssn\b|social security"),
    Kind("secret", r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{24,}+", "[A-Za-z0-9_]{24}",
         lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), 0.4, "token|secret|passw|api.?key"),
]
KINDS = [*BASE_KINDS, *FURTHER_KINDS]
_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _spans(text: Column, kind: Kind) -> Column:
    """Spans of one kind with their scores; positions count code points and ``end`` is exclusive."""
    found, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)

    # The text between two matches gives the distance from one to the next.
    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        near = F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_GAIN).otherwise(0.0))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        kept = kind.valid(pair["match"]) & (score >= MIN_SCORE)
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("match")), lambda p: p["match"].isNotNull())
    placed = F.aggregate(pairs, start, place, lambda done: done["spans"])
    return F.when(text.rlike(kind.hint), placed).otherwise(F.array().cast(_SPANS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``pii_spans``: (kind, start, end, score) by kind as in KINDS, then start.

    Matches of one kind never overlap; those of different kinds may.  A null text counts as empty
    and has no spans.  All rows and columns stay; a column ``pii_spans`` of the input is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("pii_spans", F.concat(*[_spans(text, kind) for kind in KINDS]))


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def describe_spans(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def cover(done: Column, span: Column) -> Column:
        clear = span["start"] >= done["at"]
        before = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            clear, F.concat(done["out"], before, F.lit("<"), span["kind"], F.lit(">"))).otherwise(done["out"]).alias("out"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(by_start, start, cover, lambda done: F.concat(
        done["out"], F.substr(text, done["at"] + 1, F.length(text))))).otherwise(text)
