"""Native text measures shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the array holds twice or more.

    ``words`` must be cheap to read again (a lambda variable or a stored
    column). Windows are sorted by hash, so equal ones are neighbours and a
    very long text costs n log n.
    """
    last = F.size(words) - width
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.struct(
            F.xxhash64(*[F.get(words, i + k) for k in range(width)]).alias("hash"), i.alias("at")
        ),
    )

    def starts(ordered: Column) -> Column:
        return F.transform(
            ordered,
            lambda w, i: F.when(
                (w["hash"] == F.get(ordered, i - 1)["hash"])
                | (w["hash"] == F.get(ordered, i + 1)["hash"]),
                w["at"],
            ),
        )

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(
                at, lambda a, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - a, F.lit(width)))
            ),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    repeated = let(F.sort_array(windows), starts)
    return F.when(last < 1, F.lit(0).cast("long")).otherwise(
        let(F.sort_array(F.array_compact(repeated)), covered)
    )


def earlier(values: Column, combine: Callable[[Column, Column], Column], start: Column, block: int = 64) -> Column:
    """At each place of an array, all elements before it combined, beginning with ``start``.

    ``combine`` must be associative, with ``start`` as its neutral value. Blocks, and
    blocks of blocks, are combined first, so that a place needs few steps even in
    an array of millions.
    """

    def total(part: Column) -> Column:
        return F.aggregate(part, start, lambda a, v: combine(a, v))

    def blocks(v: Column) -> Column:
        last = F.greatest(F.floor((F.size(v) - 1) / block).cast("int"), F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda b: total(F.slice(v, b * block + 1, F.lit(block))))

    def within(v: Column, before: Column) -> Column:
        return F.transform(
            v,
            lambda _, i: combine(
                F.get(before, F.floor(i / block).cast("int")), total(F.slice(v, i - i % block + 1, i % block))
            ),
        )

    def over_blocks(small: Column, large: Column) -> Column:
        first = F.transform(large, lambda _, i: total(F.slice(large, F.lit(1), i)))
        return let(first, lambda before: within(small, before))

    return let(
        values,
        lambda v: let(
            blocks(v),
            lambda b: let(let(blocks(b), lambda c: over_blocks(b, c)), lambda before: within(v, before)),
        ),
    )
