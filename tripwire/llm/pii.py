"""Personal data in texts, found and redacted with built-in SQL functions only.

Patterns propose spans. Validators confirm them: number ranges, digit counts,
the Luhn checksum of payment cards and the mod-97 checksum of IBANs. Words
shortly before a span raise its score. E-mail addresses, IP addresses, cards
and phone numbers count once they are valid; IBANs and national ids need a
score of 0.5 as well, which a national id reaches by its context alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK, OTHER_MARK = "\x01", "\x02"
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5
BLOCK = 256

SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string, score: double>>"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, also where a lambda below uses it for each element."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _running(values: Column, zero: Column, join: Callable[[Column, Column], Column]) -> Column:
    """[zero, join(zero, v1), join(join(zero, v1), v2), ...], by blocks so that long arrays aren't copied for each element."""

    def run(part: Column, begin: Column) -> Column:
        return F.aggregate(part, F.array(begin), lambda so_far, x: F.concat(so_far, F.array(join(F.element_at(so_far, -1), x))))

    def over(blocks: Column) -> Column:
        ends = run(F.transform(blocks, lambda b: F.aggregate(b, zero, join)), zero)
        return _let(ends, lambda e: F.concat(F.flatten(F.transform(blocks, lambda b, i: F.slice(run(b, e[i]), 1, F.size(b)))), F.array(F.element_at(e, -1))))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda g: F.slice(values, g * BLOCK + 1, BLOCK))
    return _let(blocks, over)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _ip_parts_fit(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.lit(0)) <= 255))


def luhn(value: Column) -> Column:
    """Whether the digits of a text pass the Luhn check."""

    def add(total: Column, digit: Column, i: Column) -> Column:
        twice = digit * 2
        return total + F.when(i % 2 == 1, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit)

    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: F.struct(F.coalesce(d.try_cast("int"), F.lit(0)).alias("d"), i.alias("i")))
    return F.aggregate(digits, F.lit(0), lambda total, x: add(total, x["d"], x["i"])) % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an IBAN's check digits are right: moved to the end and with letters as 10 to 35, it leaves 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        return F.when(c == "", rest).when(c <= "9", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A pattern starts only where its longest match can start, and is possessive: texts of any length take linear time and no stack."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    hint: str | None = None  # a text without it has no match
    scored: bool = False


_LOCAL = "A-Za-z0-9._%+-"
KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, "mail|contact", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts_fit, 0.6, r"\bip\b|address|host|server", "."),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", luhn, 0.7, "card|credit|visa|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), 0.6, "phone|tel|call|mobile|fax", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])", mod_97, 0.8, "iban|account|bank", scored=True),
    Kind("national_id", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda v: F.lit(True), 0.2, r"\bssn\b|social security|national id", "-", scored=True),
)
BASE = ("email", "ip", "card", "phone")


def _spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """The text is cut before and after each match; lengths of the pieces give positions."""
    none = F.array().cast(SPANS)

    def span(pieces: Column, at: Column, i: Column) -> Column:
        near = F.lower(F.right(pieces[i - 1], F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), 0.3).otherwise(0.0)
        return F.struct(at[i].alias("start"), F.lit(rank).alias("rank"), at[i + 1].alias("end"), F.lit(kind.name).alias("kind"), F.least(F.round(score, 2), F.lit(1.0)).alias("score"))

    def of_pieces(pieces: Column) -> Column:
        matches = F.filter(F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)), lambda i: kind.valid(pieces[i]))
        at = _running(F.transform(pieces, lambda p: F.char_length(p).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b)
        spans = _let(at, lambda a: F.transform(matches, lambda i: span(pieces, a, i)))
        if kind.scored:
            spans = F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)
        return F.when(F.size(pieces) < 3, none).otherwise(spans.cast(SPANS))

    cut = F.split(F.regexp_replace(text, kind.pattern, f"{MARK}$0{MARK}"), MARK)
    found = _let(cut, of_pieces)
    return F.when(F.contains(text, F.lit(kind.hint)), found).otherwise(none) if kind.hint else found


def personal_data(text: Column) -> Column:
    """All spans of a text by start, then kind; positions count code points and end is exclusive. A null has none."""
    clean = F.translate(F.coalesce(text, F.lit("")), MARK, OTHER_MARK)
    return _let(clean, lambda t: F.array_sort(F.concat(*(_spans_of(t, rank, kind) for rank, kind in enumerate(KINDS)))))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; of spans that overlap, the first names them all."""

    def piece(wide: Column, found: Column, after: Column, i: Column) -> Column:
        s, e = found[i], after[i]
        between = F.decode(F.substring(wide, (4 * e + 1).cast("int"), F.greatest(4 * (s["start"] - e), F.lit(0)).cast("int")), "UTF-32")
        return F.when(s["start"] >= e, F.concat(between, F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")

    def joined(wide: Column, found: Column, after: Column) -> Column:
        last = F.element_at(after, -1)
        rest = F.decode(F.substring(wide, (4 * last + 1).cast("int"), F.length(wide)), "UTF-32")
        return F.concat(F.array_join(F.transform(F.sequence(F.lit(0), F.size(found) - 1), lambda i: piece(wide, found, after, i)), ""), rest)

    def of_spans(found: Column) -> Column:
        ends = _running(F.transform(found, lambda s: s["end"]), F.lit(0).cast("long"), lambda a, b: F.greatest(a, b))
        return _let(F.encode(text, "UTF-32"), lambda wide: _let(ends, lambda after: joined(wide, found, after)))

    return F.when(F.size(spans) > 0, _let(spans, of_spans)).otherwise(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data`` to every document, replacing a column of that name. No row moves between executors."""
    return docs.withColumn("personal_data", personal_data(F.col("text")))


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data redacted in ``text``; a null text stays null, other columns stay as they are."""
    return find_personal_data(docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))).select(
        *(redact(F.col("text"), F.col("personal_data")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)
    )
