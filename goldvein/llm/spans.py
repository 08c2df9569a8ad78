"""Text spans as columns: regular-expression matches with their offsets, and what is done with them.

A span is a struct of ``start``, ``kind``, ``end`` (code points, end exclusive),
``value`` (the matched text) and ``before`` (up to ``CONTEXT`` characters in front
of it). Everything here is a built-in function that runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40
#: Matches that are gathered at a time. Each one copies the list of those before it, so lists stay short.
TOGETHER = 256
SPAN_TYPE = "struct<start: bigint, kind: int, end: bigint, value: string, before: string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it within a loop."""
    return F.transform(F.array(value), use)[0]


def find(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in a non-null text, in order."""
    none = F.array().cast(f"array<{SPAN_TYPE}>")

    def located(found: Column, between: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(between[i])
            end = start + F.length(found[i])
            span = F.struct(
                start.cast("bigint").alias("start"), F.lit(kind).alias("kind"), end.cast("bigint").alias("end"),
                found[i].alias("value"), F.right(between[i], F.lit(CONTEXT)).alias("before"),
            )
            return F.struct(end.cast("bigint").alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        def add_block(state: Column, i: Column) -> Column:
            block = F.sequence(i, F.least(i + TOGETHER, F.size(found)) - 1)
            added = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), add)
            return let(added, lambda own: F.struct(
                own["at"].alias("at"), F.concat(state["blocks"], F.array(own["spans"])).alias("blocks")
            ))

        first = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<array<{SPAN_TYPE}>>").alias("blocks"))
        starts = F.sequence(F.lit(0), F.size(found) - 1, F.lit(TOGETHER))
        return F.flatten(F.aggregate(starts, first, add_block)["blocks"])

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(
            F.size(found) > 0, let(F.split(text, pattern, -1), lambda between: located(found, between))
        ).otherwise(none),
    )


def outside(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``."""
    return F.filter(
        spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"]))
    )


def in_order(*spans: Column) -> Column:
    """All spans by start, then by kind."""
    return F.array_sort(F.concat(*spans))


def listed(spans: Column, names: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, joined by commas; ``names`` are the kinds' names by number."""
    kinds = F.array(*map(F.lit, names))
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )


def count_kind(spans: Column, kind: int) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with each span (in order) replaced by ``mask``; overlapping spans share one mask."""

    def cut(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(state["parts"], F.array(gap, F.lit(mask)))).otherwise(state["parts"]).alias("parts"),
        )

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = let(
        F.aggregate(spans, first, cut),
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text))),
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)
