"""Binary search of a sorted array column, as JVM-side column expressions.

Lookups of the form "which interval holds this seq" are answered without a
range join: the small side is grouped into one row per bin whose array lists
the intervals overlapping it, sorted by their start, and each event searches
the one row it equi-joins to.  However many intervals crowd into a bin, an
event takes a logarithmic number of comparisons, and no event is paired with
every interval of its bin.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_entries(entry: Column) -> Column:
    """Aggregate: the group's ``entry`` structs sorted by their first field.
    Use over a small side only (intervals, markers), never over events."""
    return F.array_sort(F.collect_list(entry))


def search_steps(entries: str) -> Column:
    """Halvings a search of ``entries`` takes: the bit length of its size."""
    return F.length(F.bin(F.size(entries)))


def entry_at_or_before(
    entries: str, key: str, value: Column, steps: str, fits: Callable[[Column], Column] | None = None
) -> Column:
    """The entry of the sorted array ``entries`` with the greatest ``key`` at
    or below ``value``, NULL if every key is above it or the entry doesn't pass
    ``fits``.

    A binary search of ``steps`` halvings (see :func:`search_steps`) that
    keeps lo <= answer <= hi, where positions are 1-based and 0 means none.  Its
    last step takes the entry, so the search stands in a plan once.
    """
    n = F.size(entries)

    def halve(acc: Column, _step: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi + 1) / 2).cast("int")
        at_or_before = F.element_at(entries, mid)[key] <= value
        return F.when(lo >= hi, acc).otherwise(
            F.struct(
                F.when(at_or_before, mid).otherwise(lo).alias("lo"),
                F.when(at_or_before, hi).otherwise(mid - 1).alias("hi"),
            )
        )

    def take(found: Column, position: Column) -> Column:
        entry = F.element_at(entries, F.greatest(position, F.lit(1)))
        return F.when(found & fits(entry), entry) if fits else F.when(found, entry)

    searched = F.aggregate(
        F.sequence(F.lit(1), F.col(steps)),
        F.struct(F.lit(0).alias("lo"), n.alias("hi")),
        halve,
        lambda acc: take(acc["lo"] >= 1, acc["lo"]),
    )
    # Most bins hold a single entry; they need no search.
    single = take(F.element_at(entries, 1)[key] <= value, F.lit(1))
    return F.when(n == 1, single).otherwise(searched)
