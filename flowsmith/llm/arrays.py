"""Column expressions over long arrays and texts whose cost doesn't grow with the square of the length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points of text that one lookup reads beside what it returns.
BLOCK = 512


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each element with all before it.

    Each pass doubles how far an element has looked back, so an array of n
    elements takes log2(n) passes.
    """
    def passes(known: Column) -> Column:
        steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda k: k < F.size(known))
        return F.aggregate(steps, known, lambda done, k: F.transform(done, lambda v, i: F.when(
            i >= k, combine(v, F.get(done, i - k))).otherwise(v)))

    return once(values, passes)


def running_sum(values: Column) -> Column:
    """Sum of each element and all before it."""
    return running(values, lambda a, b: a + b)


def text_blocks(text: Column) -> Column:
    """``text`` in pieces of ``BLOCK`` code points, for :func:`cut`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a text, without reading it from its start."""
    first = F.floor(start / BLOCK).cast("int")
    near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, end - start)
