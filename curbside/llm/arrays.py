"""Native expressions on the words, lines and ranges of one text. None takes more than a sort's time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """The words of a text in order; none if it is null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once.

    An expression that is named inside an array function's lambda would be computed again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, describe: Callable[[list[Column]], Column]
) -> Column:
    """`describe` applied to every run of `width` consecutive items; nothing if there are fewer."""

    def slide(bound: Column) -> Column:
        firsts = F.slice(bound, 1, greatest(size(bound) - (width - 1), lit(0)))
        return transform(
            firsts,
            lambda first, at: describe(
                [first, *(bound[at + k] for k in range(1, width))]
            ),
        )

    return bind(items, slide)


def merge_ranges(ranges: Column) -> Column:
    """The union of `(start, end)` ranges, ends exclusive, as sorted ranges that neither overlap nor touch.

    With starts and ends sorted separately, a gap lies wherever a start is beyond the end before it.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        opening = F.filter(
            starts, lambda start, at: coalesce(start > get(ends, at - 1), lit(True))
        )
        closing = F.filter(
            ends, lambda end, at: coalesce(get(starts, at + 1) > end, lit(True))
        )
        return zip_with(
            opening,
            closing,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = struct(
        sort_array(ranges["start"]).alias("starts"),
        sort_array(ranges["end"]).alias("ends"),
    )
    return bind(bounds, merge)


def total_length(ranges: Column) -> Column:
    """The number of positions in disjoint ranges."""
    return aggregate(
        ranges,
        lit(0).cast("long"),
        lambda total, part: total + part["end"] - part["start"],
    )
