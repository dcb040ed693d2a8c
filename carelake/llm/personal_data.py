"""Detection of personal data: patterns propose spans, checks confirm them.

Patterns are written so that each text is read in linear time, also where it holds
very long runs of digits or letters.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import blocks, once, part_of, running_max, running_sums

# Characters on either side of a span in which context words count.
NEARBY = 40


class Kind(NamedTuple):
    """A kind of personal data.

    `hint` must match wherever `pattern` can. A span scores `score`, plus `boost` when one
    of the `context` words stands nearby, and is reported from THRESHOLD on.
    """

    name: str
    hint: str
    pattern: str
    score: float
    boost: float
    context: str


THRESHOLD = 0.5
KINDS = (
    Kind(
        "email", "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8, 0.2, "mail|contact|write|schreib|correo|courriel",
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, 0.3, "ip|address|host|server|adresse"),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++", 0.6, 0.4, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, 0.4, "phone|call|tel|mobile|anruf|fax"),
    Kind(
        "iban", "[A-Z]{2}[0-9]{2}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        0.7, 0.3, "iban|account|konto|compte|cuenta",
    ),
    Kind(
        "social_security", "[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3, 0.4, "ssn|social security|taxpayer",
    ),
    Kind("access_key", "A[KS]IA", r"(?<![A-Za-z0-9])A[KS]IA[0-9A-Z]{16}(?![A-Za-z0-9])", 0.9, 0.1, "key|aws|access"),
    Kind(
        "secret", r"(?i)(?:password|passwd|token|secret|api[_-]?key)[\x20\"']{0,2}[=:]",
        r"(?<=(?i:password|passwd|token|secret|api[_-]?key)[\x20\"']{0,2}[=:][\x20\"']{0,2})(?<![A-Za-z0-9+/_.~-])[A-Za-z0-9+/_.~-]{8,}+",
        0.7, 0.3, "login|user|auth",
    ),
)


def _mod97(account: Column) -> Column:
    """Remainder of an account number whose first four characters are moved to its end."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    chars = F.split(F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4))), "")

    def step(r: Column, c: Column) -> Column:
        letter = (r * 100 + F.ascii(c) - 55) % 97
        return F.when(c == "", r).when(c >= "A", letter).otherwise((r * 10 + F.ascii(c) - 48) % 97)

    return F.aggregate(chars, F.lit(0), step)


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return ~found.rlike(r"(?<![0-9])0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return _mod97(found) == 1
    return F.lit(True)


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind: code points, end exclusive."""

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, kind.pattern, -1), lambda x: F.length(x))
        both = F.zip_with(gaps, found, lambda gap, x: gap + F.coalesce(F.length(x), F.lit(0)))
        return once(running_sums(both), lambda ends: F.transform(found, lambda x, i: F.struct(
            (F.get(ends, i) - F.length(x)).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"), F.lit(kind.name).alias("kind"), x.alias("found"),
        )))

    def scored(x: Column, parts: Column) -> Column:
        left = F.greatest(x["start"] - NEARBY, F.lit(0))
        around = F.concat(part_of(parts, left, x["start"]), F.lit(" "), part_of(parts, x["end"], x["end"] + NEARBY))
        near = F.lower(around).rlike(rf"\b(?:{kind.context})")
        return x.withField("score", F.lit(kind.score) + F.when(near, kind.boost).otherwise(0.0))

    def likely(kept: Column) -> Column:
        rated = once(blocks(text), lambda parts: F.transform(kept, lambda x: scored(x, parts)))
        return F.when(F.size(kept) > 0, F.filter(rated, lambda x: x["score"] >= THRESHOLD)).otherwise(F.array())

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    kept = F.filter(once(found, placed), lambda x: _confirmed(kind.name, x["found"]))
    return F.when(text.rlike(kind.hint), once(kept, likely)).otherwise(F.array())


def _all_spans(text: Column) -> Column:
    return F.sort_array(F.concat(*[_spans(text, kind, rank) for rank, kind in enumerate(KINDS)]))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` plus `personal_data`: an array of (start, rank, end, kind, found, score).

    Spans are sorted by start, then in the order of KINDS. `start` and `end` count code
    points, `end` is exclusive. Matches of one kind don't overlap; those of different
    kinds may. Null and empty texts have none. An existing column `personal_data` is
    replaced.
    """
    return docs.withColumn("personal_data", _all_spans(F.coalesce(F.col(text), F.lit(""))))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets.

    Where spans overlap, the one that starts first names the replacement. Other columns
    stay as they are.
    """
    content = F.col(text)

    def cut(spans: Column, parts: Column, ends: Column) -> Column:
        def piece(x: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when(x["start"] >= done, F.concat(part_of(parts, done, x["start"]), F.lit("["), x["kind"], F.lit("]"))).otherwise("")

        rest = part_of(parts, F.element_at(ends, -1), F.length(content))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    def clean(spans: Column) -> Column:
        ends = running_max(F.transform(spans, lambda x: x["end"]))
        return F.when(F.size(spans) > 0, once(blocks(content), lambda parts: once(ends, lambda e: cut(spans, parts, e)))).otherwise(content)

    return docs.withColumn(text, once(_all_spans(F.coalesce(content, F.lit(""))), clean))
