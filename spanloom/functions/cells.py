"""Binning of character offsets to turn range joins into equi-joins.

Two intersecting ranges share the bin in which the later one starts. Bin IDs wrap around to bound
the row fan-out from an invalid offset far beyond the end of the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, least, lit, pmod, sequence, transform

BIN_WIDTH_CHARS = 128
NUM_RANGE_BINS = 1024


def offset_to_bin(offset: Column) -> Column:
    return pmod(floor(offset / BIN_WIDTH_CHARS), lit(NUM_RANGE_BINS))


def range_to_bins(start: Column, end: Column) -> Column:
    """Return the distinct bins from `start` to `end` inclusive, or the start bin if reversed."""
    first = floor(start / BIN_WIDTH_CHARS)
    last = least(
        greatest(floor(end / BIN_WIDTH_CHARS), first), first + (NUM_RANGE_BINS - 1)
    )
    return transform(
        sequence(first, last), lambda bin_id: pmod(bin_id, lit(NUM_RANGE_BINS))
    )
