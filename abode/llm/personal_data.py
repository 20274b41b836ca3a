"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a column expression, so no text leaves the JVM. Patterns are
written to read each text once, however long a run of digits or letters is:
they start only where a run starts, and never give back what they matched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters on either side of a span in which context words are looked for.
NEARBY = 40
CONTEXT_BONUS = 0.4
# Prefix sums over a text's spans are taken in blocks of so many.
_BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_ip(text: Column) -> Column:
    """Four numbers of at most 255 each, leading zeros allowed."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return text.rlike(rf"^{part}(?:\.{part}){{3}}$")


def is_card(text: Column) -> Column:
    """12 to 19 digits that pass the Luhn check."""
    digits = _digits(text)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def is_phone(text: Column) -> Column:
    return F.length(_digits(text)).between(9, 15)


def is_iban(text: Column) -> Column:
    """15 to 34 characters whose number, with the first four moved to the end, is 1 modulo 97."""
    code = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(code, 5, 34), F.substring(code, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    rest = F.aggregate(values, F.lit(0), lambda sum_, v: (sum_ * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(code).between(15, 34) & (rest == 1)


def is_social_security_number(text: Column) -> Column:
    """Three groups of digits outside the ranges that are never issued."""
    return ~text.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes it, what confirms it, and words that often stand near it."""

    name: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] | None = None


# Confirmed spans of these kinds are always reported.
BASE = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "mail|contact|write|address",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.5, r"\bip\b|address|server|host|login", is_ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.6, "card|visa|credit|debit|payment|karte|carte|tarjeta", is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax|whatsapp", is_phone),
)
# These need a checksum or a context word to reach the limit of 0.5.
MORE = (
    Kind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        0.8,
        "iban|bank|account|konto|compte|cuenta",
        is_iban,
    ),
    Kind(
        "card_in_run",
        r"(?<=[0-9][\x20-])[0-9]{13,19}+(?![0-9])|(?<![0-9])[0-9]{13,19}+(?=[\x20-][0-9])",
        0.5,
        "card|visa|credit|debit|payment|karte|carte|tarjeta",
        is_card,
    ),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security", is_social_security_number),
    Kind("secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+", 0.2, "token|secret|password|passwd|api.?key|credential"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def _block_starts(steps: Column) -> Column:
    """Sums of all steps before each block of _BLOCK steps."""
    blocks = F.sequence(F.lit(0), F.floor(F.size(steps) / _BLOCK).cast("int"))
    sums = F.transform(blocks, lambda b: _sum(F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK))))
    return _let(sums, lambda all_: F.transform(all_, lambda _, b: _sum(F.slice(all_, F.lit(1), b))))


def _spans(text: Column, kind: Kind, order: int, least: float) -> Column:
    """The confirmed spans of one kind that score ``least`` or more."""

    def scored(found: Column, gaps: Column) -> Column:
        # The text between two matches gives their positions and their context.
        def span(match: Column, i: Column) -> Column:
            near = F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(NEARBY)), F.left(F.get(gaps, i + 1), F.lit(NEARBY)))
            with_context = round(min(1.0, kind.score + CONTEXT_BONUS), 2)
            score = F.when(near.rlike(f"(?i){kind.context}"), with_context).otherwise(kind.score)
            return F.struct(match.alias("text"), i.alias("i"), score.alias("score"))

        spans = F.filter(F.transform(found, span), lambda s: s["score"] >= least)
        return F.filter(spans, lambda s: kind.confirm(s["text"])) if kind.confirm else spans

    def placed(found: Column, gaps: Column, spans: Column) -> Column:
        steps = F.transform(found, lambda match, i: (F.length(match) + F.length(F.get(gaps, i))).cast("long"))

        def place(span: Column, steps: Column, starts: Column) -> Column:
            block = F.floor(span["i"] / _BLOCK).cast("int")
            end = F.get(starts, block) + _sum(F.slice(steps, block * _BLOCK + 1, span["i"] % _BLOCK + 1))
            return F.struct(
                (end - F.length(span["text"])).alias("start"),
                F.lit(order).alias("kind_order"),
                end.alias("end"),
                F.lit(kind.name).alias("kind"),
                span["score"].alias("score"),
                span["text"].alias("text"),
            )

        return _let(steps, lambda all_: _let(_block_starts(all_), lambda starts: F.transform(spans, lambda s: place(s, all_, starts))))

    none = F.array().cast("array<struct<start:long,kind_order:int,end:long,kind:string,score:double,text:string>>")
    gaps = F.split(text, kind.pattern, -1)
    return _let(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(
            _let(
                gaps,
                lambda gap: _let(scored(found, gap), lambda spans: F.when(F.size(spans) == 0, none).otherwise(placed(found, gap, spans))),
            )
        ),
    )


def find_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Add ``personal_data``: all spans of personal data in ``text``, in order.

    A span has ``start`` and ``end`` (in characters, the end exclusive), ``kind``,
    ``score`` and ``text``; ``kind_order`` decides between spans with one start.
    The kinds in BASE are found without overlap within a kind, and whatever passes
    their check is reported. Those in MORE must also score ``least_score``, for
    which some need a context word within NEARBY characters; they may overlap
    others. A null or empty text has an empty array. Other columns stay, except
    for one of the new column's name, and repeated rows are all searched.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [(k, 0.0) for k in BASE] + [(k, least_score) for k in MORE]
    spans = [_spans(text, kind, i, least) for i, (kind, least) in enumerate(kinds)]
    return docs.withColumn("personal_data", F.sort_array(F.concat(*spans)))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
