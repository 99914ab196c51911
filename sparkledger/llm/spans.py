"""Matches of a pattern with their places, in built-in functions."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from sparkledger.functions.core import bound

_SPAN = "array<struct<start:int,end:int,text:string>>"
#: Matches that are placed together.
BLOCK = 256


def _placed(pairs: Column, first: Column) -> Column:
    """Spans of matches that come with the gap before each; the first gap starts at ``first``."""
    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.array_append(
            state["done"], F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("text"))).alias("done"))

    return F.aggregate(pairs, F.struct(first.alias("at"), F.array().cast(_SPAN).alias("done")), add, lambda state: state["done"])


def spans(text: Column, pattern: str, *signs: str) -> Column:
    """All matches, from the left and without overlap: start, end (exclusive) in code points, and text.

    Spark gives matches without places; the text between them gives these.
    Matches are placed in blocks, since a growing array is copied with every
    match. Every match holds one of the ``signs``, if any are given: texts
    without them, found by a plain search, are spared the pattern.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    width = lambda block: F.aggregate(block, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["match"]))
    in_blocks = lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda k: F.slice(all_, k, BLOCK))
    starts = lambda blocks: F.aggregate(blocks, F.array(F.lit(0)), lambda at, block: F.array_append(at, F.element_at(at, -1) + width(block)))
    placed = bound(F.filter(pairs, lambda p: p["match"].isNotNull()), lambda all_: F.when(F.size(all_) <= BLOCK, _placed(all_, F.lit(0))).otherwise(
        bound(in_blocks(all_), lambda blocks: F.flatten(F.zip_with(
            blocks, F.slice(starts(blocks), 1, F.size(blocks)), _placed)))))
    some = reduce(or_, (text.contains(s) for s in signs)) if signs else F.lit(True)
    return F.when(some & text.rlike(pattern), placed).otherwise(F.array().cast(_SPAN))


def meets(other: Column) -> Column:
    """Whether a row's span overlaps one of the same text for which ``other`` holds.

    Rows have the columns ``id``, ``start`` and ``end``. Of the others that
    start no later, the one that ends last decides; of those that start no
    earlier, the one that starts first.
    """
    of_text = Window.partitionBy("id")
    so_far = lambda order: of_text.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last_end = F.max(F.when(other, F.col("end"))).over(so_far(F.asc("start")))
    next_start = F.min(F.when(other, F.col("start"))).over(so_far(F.desc("start")))
    return F.coalesce(last_end > F.col("start"), F.lit(False)) | F.coalesce(next_start < F.col("end"), F.lit(False))


def tagged(found: Column, kind: str, order: int) -> Column:
    """Spans with their kind, in a form that sorts by start, then by the order of kinds."""
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def written(found: Column) -> Column:
    """``kind:start:end`` of tagged spans, sorted and joined by commas; no spans give an empty text."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
