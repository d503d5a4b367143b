"""Personal data in texts: proposed by pattern, confirmed by checksum, scored by context.

Patterns propose spans.  Card numbers must pass Luhn's check and bank account
numbers the mod-97 check; addresses and telephone numbers have bounds on their
parts.  Words near a span, such as "card" or "token", raise its score, and kinds
that are weak by themselves are reported only with such a word beside them.

All of it is one projection of column expressions.  Patterns use possessive
repetition and start only where a run of their characters starts, so that time
stays in proportion to the text for runs of any length.

Defined cases: a null or empty text has no span; texts are judged each for
itself, so repeated rows repeat their result.  Spans count code points from 0,
end exclusive.  Further columns stay as they are; ``spans`` and, when masking,
the text are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import whole_text

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
CONTEXT_CHARS = 40
RUN_LENGTH = 100
BLOCK_CHARS = 4096


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """13 to 19 digits whose weighted sum, doubling every second from the right, ends in 0."""
    doubled = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int") + 1)
    ).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return F.length(_digits(value)).between(13, 19) & (total % 10 == 0)


def _mod_97(value: Column) -> Column:
    """An international bank account number: its country and check digits moved
    to the end and letters read as 10 to 35, it leaves 1 when divided by 97."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    rest = F.aggregate(moved, F.lit(0), lambda a, c: F.when(
        c.between("0", "9"), (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


def _octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("long") <= 255, F.lit(False)))


class Kind(NamedTuple):
    """``base`` is the score without a word of ``context`` nearby; spans that score under 0.5 are dropped.

    The span is the pattern's ``group``.  One that looks ahead of the match lets the
    next proposal start within the span, in case this one isn't confirmed.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    base: float
    context: str
    group: int = 0


# Countries by the length of their international bank account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO FK GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban(length: int, countries: str) -> str:
    """In groups of four and a rest, with or without spaces between them."""
    fours, rest = divmod(length - 4, 4)
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")


_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = [
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9,
         "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), 0.7,
         "phone|tel|call|mobile|fax"),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join(_iban(*c) for c in IBAN_COUNTRIES.items())})\b))[A-Z]{{2}}[0-9]{{2}}", _mod_97, 0.8,
         "iban|account|bank", group=1),
    Kind("secret", r"\b[0-9A-Fa-f]{32,64}+\b", lambda v: v.rlike("[0-9]"), 0.3, "token|secret|key|passw"),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is read."""
    return F.transform(F.array(value), body)[0]


def _with_running(values: Column, combine: Callable[[Column, Column], Column], body: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``body`` of a function that combines all whole numbers of ``values`` before an index, from 0.

    Runs of ``RUN_LENGTH`` are combined first.  Carrying a growing result along the
    array would copy it at every step.
    """
    def of_runs(runs: Column) -> Column:
        totals = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), combine))
        upto = _let(totals, lambda totals: F.transform(
            F.sequence(F.lit(0), F.size(totals)), lambda n: F.aggregate(F.slice(totals, 1, n), F.lit(0), combine)))
        run_of = lambda i: F.floor(i / RUN_LENGTH).cast("int")
        return _let(upto, lambda upto: body(lambda i: F.aggregate(
            F.slice(F.get(runs, run_of(i)), 1, i % RUN_LENGTH), F.get(upto, run_of(i)), combine)))

    firsts = lambda array: F.sequence(F.lit(1), F.size(array) + 1, F.lit(RUN_LENGTH))
    return _let(values, lambda array: _let(F.transform(firsts(array), lambda first: F.slice(array, first, RUN_LENGTH)), of_runs))


def _spans(text: Column, kind: Kind) -> Column:
    """The kind's confirmed spans in text order: lengths of matches and of what parts them add up to places."""
    found_in = F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("m"), F.split(text, kind.pattern).alias("gap"),
                        *([F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)).alias("value")] if kind.group else []))

    def place(read: Column) -> Column:
        part = lambda name, i: F.coalesce(F.get(read[name], i), F.lit(""))
        value = lambda i: part("value" if kind.group else "m", i)

        def span(i: Column, before: Callable[[Column], Column]) -> Column:
            start = before(i) + F.length(part("gap", i))
            near = F.concat(F.right(F.concat(part("gap", i - 1), part("m", i - 1), part("gap", i)), F.lit(CONTEXT_CHARS)), part("m", i),
                            F.left(F.concat(part("gap", i + 1), part("m", i + 1), part("gap", i + 2)), F.lit(CONTEXT_CHARS)))
            return _let(start, lambda start: F.struct(
                F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(value(i))).alias("end"),
                F.when(near.rlike(f"(?i){kind.context}"), min(1.0, kind.base + 0.3)).otherwise(kind.base).alias("score")))

        sure = F.filter(F.transform(read["m"], lambda _, i: i), lambda i: kind.confirm(value(i)))
        lengths = F.transform(read["m"], lambda m, i: F.length(m) + F.length(part("gap", i)))
        return _with_running(lengths, lambda a, b: a + b, lambda before: F.filter(
            F.transform(sure, lambda i: span(i, before)), lambda s: s["score"] >= 0.5))

    return F.when(text.rlike(kind.pattern), _let(found_in, place)).otherwise(F.array()).cast(SPANS_TYPE)


def find_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``spans``: kind, start, end and score, by kind in the order of ``KINDS``, then start."""
    return docs.withColumn("spans", F.concat(*[_spans(whole_text(text), k) for k in KINDS]))


def mask_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind in angle brackets.

    Of overlapping spans the first names the kind and all of them are covered.
    """
    found = find_pii(docs.withColumn(text, F.col(text)), text)
    ordered = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))

    def mask(blocks: Column) -> Column:
        def between(first: Column, last: Column) -> Column:
            """Code points of the text, cut from the few blocks that hold them."""
            block = F.floor(first / BLOCK_CHARS).cast("int")
            held = F.slice(blocks, block + 1, F.floor(last / BLOCK_CHARS).cast("int") - block + 1)
            return F.substr(F.array_join(held, ""), first % BLOCK_CHARS + 1, last - first)

        def piece(s: Column, covered: Column) -> Column:
            return F.when(s["start"] >= covered, F.concat(between(covered, s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        def pieces(spans: Column) -> Column:
            ends = F.transform(spans, lambda s: s["end"])
            masked = _with_running(ends, lambda a, b: F.greatest(a, b), lambda before: F.transform(
                spans, lambda s, i: _let(before(i), lambda covered: piece(s, covered))))
            return F.concat(F.array_join(masked, ""), F.substr(F.col(text), F.array_max(ends) + 1, F.length(text)))

        return _let(ordered, pieces)

    masked = _let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)), mask)
    return found.withColumn(text, F.when(F.size("spans") > 0, masked).otherwise(F.col(text))).drop("spans")
