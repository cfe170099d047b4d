"""Spans of pattern matches inside texts, as column expressions.

A span is a struct (kind, start, end, value, before): code-point offsets with an
exclusive end, the matched string, and the text in front of it, at most
`CONTEXT` characters back to the match before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40
SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
NO_SPANS = f"array<{SPAN}>"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once, however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def running_sums(numbers: Column) -> Column:
    """The sum of an array up to each place.

    Sums of blocks are added up first and then each block's own numbers, which takes n * sqrt(n) steps; a list that grows
    by one in each step would be copied n times.
    """
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)

    def within(x: Column, step: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / step).cast("int")), lambda b: total(F.slice(x, b * step + 1, step)))
        bases = let(blocks, lambda sums: F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))))
        return let(bases, lambda base: F.transform(x, lambda _, i: F.get(base, F.floor(i / step).cast("int")) + total(F.slice(x, i - i % step + 1, i % step + 1))))

    sums = let(numbers, lambda x: let(F.ceil(F.sqrt(F.size(x))).cast("int"), lambda step: within(x, step)))
    return F.when(F.size(numbers) > 0, sums).otherwise(F.array().cast("array<int>"))


def spans(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """The spans of `found`, which is the stored column of `matches(text, pattern)`.

    The pieces between the matches give the offsets. Texts without a match are
    not split.
    """
    def placed(gaps: Column) -> Column:
        ends = running_sums(F.transform(found, lambda value, k: F.length(F.get(gaps, k)) + F.length(value)))
        return let(ends, lambda end: F.transform(found, lambda value, k: F.struct(
            F.lit(kind).alias("kind"), (F.get(end, k) - F.length(value)).alias("start"), F.get(end, k).alias("end"),
            value.alias("value"), F.right(F.get(gaps, k), F.lit(CONTEXT)).alias("before"))))

    return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), placed).cast(NO_SPANS)).otherwise(F.array().cast(NO_SPANS))


def apart(added: Column, base: Column) -> Column:
    """The spans of `added` that overlap none of `base`."""
    return F.filter(added, lambda a: ~F.exists(base, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))


def written(found: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined in their order."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digits(value: Column) -> Column:
    """Only the ASCII digits of a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    doubled = F.transform(
        F.split(F.reverse(number), ""),
        lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def of_kind(found: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(found, lambda s: s["kind"] == kind)
