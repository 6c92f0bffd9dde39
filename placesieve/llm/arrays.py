"""Array expressions that Spark doesn't provide natively."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_SCAN_BLOCK_SIZE = 128


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array using ``combine``, with an initial value of 0.

    Each append copies the array, so values are processed in blocks to limit the quadratic cost on long arrays.
    """

    def scan(items: Column, initial: Column) -> Column:
        prefixes = aggregate(
            items,
            array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )
        return F.slice(prefixes, 1, size(items))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        return flatten(zip_with(blocks, scan(block_totals, lit(0)), scan))

    def split_into_blocks(items: Column) -> Column:
        block_starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)
