"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if several lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def replace_element(items: Column, index: Column, item: Column) -> Column:
    """Replace the element at a zero-based index. Other elements are copied, not re-evaluated."""
    return concat(
        F.slice(items, 1, index), array(item), F.slice(items, index + 2, size(items))
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array with an O(n log n) stride-doubling scan."""

    def add_stride(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums, lambda total, i: total + zeroifnull(get(sums, i - stride))
        )

    def scan(values: Column) -> Column:
        max_exponent = log2(size(values) + 1).cast("int")
        return aggregate(sequence(lit(0), max_exponent), values, add_stride)

    return let(numbers, scan)
