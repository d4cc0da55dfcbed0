"""Loads of the accounting component: epochs and the events inside them.

Each LOAD marker of a server opens an epoch that lasts until the server's next
marker of either kind; counters and the name cap restart at every load.  The
markers are a small dimension table, so the per-server window over them is
cheap.  Events are matched to their epoch without a range join: each server's
seqs are cut into bins of equal width, an event equi-joins on (server, bin)
to the one row listing the epochs that overlap its bin, and a binary search of
that row finds its epoch.  Both lookups are broadcast when their counted bound
allows, so the events are never shuffled for it, and a server with very many
loads, even loads crowded into one bin, costs each event a logarithmic number
of comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.search import entry_at_or_before, search_steps, sorted_entries
from loadledger.operators.joins import broadcast_if_small
from loadledger.schema import LOAD
from loadledger.session import materialize


def distinct_markers(markers: DataFrame) -> DataFrame:
    """Lifecycle markers with redelivered copies (same instance_id, seq) once;
    copies are identical rows."""
    return markers.select("instance_id", "seq", "action", "marked_at").distinct()


def epoch_bounds(markers: DataFrame) -> DataFrame:
    """One row per epoch: instance_id, epoch (1-based in seq order of the
    server's LOAD markers), load_seq, end_seq (the server's next marker of
    either kind, NULL if none) and end_action (that marker's action)."""
    m = distinct_markers(markers).select("instance_id", "seq", "action")
    by_seq = Window.partitionBy("instance_id").orderBy("seq")
    running = by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        m.select(
            "instance_id",
            "seq",
            "action",
            F.lead("seq").over(by_seq).alias("end_seq"),
            F.lead("action").over(by_seq).alias("end_action"),
            F.count_if(F.col("action") == LOAD).over(running).cast("bigint").alias("epoch"),
        )
        .where(F.col("action") == LOAD)
        .select(
            "instance_id",
            "epoch",
            F.col("seq").alias("load_seq"),
            "end_seq",
            "end_action",
        )
    )


# Bins per epoch when a server's span of loads is cut into equal bins.
BINS_PER_EPOCH = 4
# The open-ended last epoch of a server is a single bin with this number.
TAIL_BIN = -1


def with_bin_widths(bounds: DataFrame) -> DataFrame:
    """Add each server's lookup parameters to its epochs: _first_load and
    _last_load (its first and last load seq) and _width, the bin width that
    cuts the seqs between them into about ``BINS_PER_EPOCH`` bins per epoch.
    The window is over the epoch table, one server's epochs at a time."""
    if "_width" in bounds.columns:
        return bounds
    server = Window.partitionBy("instance_id")
    return (
        bounds.withColumn("_first_load", F.min("load_seq").over(server))
        .withColumn("_last_load", F.max("load_seq").over(server))
        .withColumn(
            "_width",
            F.expr(
                f"(_last_load - _first_load) div ({BINS_PER_EPOCH} * count(1) OVER (PARTITION BY instance_id)) + 1"
            ),
        )
    )


def epoch_bins(bounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A lookup of epochs by (instance_id, bin) that needs no range join.

    Per server, the seqs from its first to its last load are cut into bins of
    equal width, about ``BINS_PER_EPOCH`` per epoch; every epoch but the last
    is listed under each bin it overlaps, and the last epoch under
    ``TAIL_BIN``.  Each bin is one row whose ``_epochs`` array holds its
    epochs as (load_seq, end_seq, epoch) in load order, with ``_steps``, the
    number of halvings a binary search of that array takes.  An event then
    equi-joins on its bin and finds its epoch in a logarithmic number of
    steps, however many loads crowd into that bin.

    Returns ``servers`` (instance_id, _first_load, _last_load, _width: one row
    per server with an epoch) and ``bins`` (instance_id, _bin, _epochs,
    _steps: at most ``7 * epochs`` rows and array entries in all, since the
    bins between the first and last load number at most ``BINS_PER_EPOCH``
    per epoch and each epoch adds at most two partial bins and one tail
    entry).  The grouping runs over the small epoch table only.
    """
    b = with_bin_widths(bounds)
    servers = b.where(F.col("load_seq") == F.col("_last_load")).select(
        "instance_id", "_first_load", "_last_load", "_width"
    )
    first = F.col("_first_load")
    width = F.col("_width")
    # Every epoch before the last ends at the next marker, so end_seq is set.
    covered = F.sequence(
        F.floor((F.col("load_seq") - first) / width).cast("bigint"),
        F.floor((F.col("end_seq") - 1 - first) / width).cast("bigint"),
    )
    listed = b.select(
        "instance_id",
        F.explode(
            F.when(F.col("load_seq") == F.col("_last_load"), F.array(F.lit(TAIL_BIN).cast("bigint")))
            .otherwise(covered)
        ).alias("_bin"),
        F.struct("load_seq", "end_seq", "epoch").alias("_epoch"),
    )
    bins = (
        listed.groupBy("instance_id", "_bin")
        # Structs sort by their first field, load_seq, unique within a server.
        .agg(sorted_entries(F.col("_epoch")).alias("_epochs"))
        .withColumn("_steps", search_steps("_epochs"))
    )
    return servers, bins


def _event_bin(seq: str = "seq") -> F.Column:
    """An event's bin in :func:`epoch_bins`; NULL before the server's first load."""
    s = F.col(seq)
    return (
        F.when(s >= F.col("_last_load"), F.lit(TAIL_BIN).cast("bigint"))
        .when(s >= F.col("_first_load"), F.floor((s - F.col("_first_load")) / F.col("_width")).cast("bigint"))
    )


def _found_epoch(seq: str = "seq") -> F.Column:
    """The (load_seq, end_seq, epoch) of the joined bin that holds the event,
    NULL when the event falls between epochs or before the first."""
    s = F.col(seq)
    return entry_at_or_before("_epochs", "load_seq", s, "_steps", lambda epoch: epoch["end_seq"].isNull() | (s < epoch["end_seq"]))


def _lookup_sides(bounds: DataFrame, bounds_rows: int | None) -> tuple[DataFrame, DataFrame]:
    servers, bins = epoch_bins(bounds)
    if bounds_rows is None:
        bounds_rows = bounds.count()
    return (
        broadcast_if_small(servers, known_max_rows=bounds_rows),
        broadcast_if_small(bins, known_max_rows=7 * bounds_rows),
    )


def counted_epochs(markers: DataFrame) -> tuple[DataFrame, int]:
    """The epoch table with its bin lookup parameters, written to the
    checkpoint folder, and its row count: a proven bound that lets every later
    join broadcast it without counting again."""
    bounds = materialize(with_bin_widths(epoch_bounds(markers)))
    return bounds, bounds.count()


def assign_epochs(
    events: DataFrame, bounds: DataFrame, keep_bounds: bool = False, bounds_rows: int | None = None
) -> DataFrame:
    """Add ``epoch`` to every event (any frame with instance_id and seq) that
    lies in an epoch of its server; events outside every epoch are dropped.
    ``bounds_rows`` is the epoch table's row count when the caller knows it.

    Two broadcast equi-joins (server, then server and bin) replace a range
    join, so the events are not shuffled, each event meets one bin row, and a
    binary search of that bin finds its epoch.
    """
    servers, bins = _lookup_sides(bounds, bounds_rows)
    binned = events.join(servers, on="instance_id", how="inner").withColumn("_bin", _event_bin())
    # Exploding the epoch, if there is one, searches once for an event; the
    # optimizer would copy a column of its own into the filter and every output.
    found = binned.join(bins, on=["instance_id", "_bin"], how="inner").select(
        *events.columns, F.explode(F.array_compact(F.array(_found_epoch()))).alias("_found")
    )
    kept = [F.col(c) for c in events.columns] + [F.col("_found")["epoch"].alias("epoch")]
    if keep_bounds:
        kept += [F.col("_found")["load_seq"].alias("load_seq"), F.col("_found")["end_seq"].alias("end_seq")]
    return found.select(*kept)


def outside_epochs(events: DataFrame, bounds: DataFrame, bounds_rows: int | None = None) -> DataFrame:
    """Events that lie in no epoch of their server (servers without markers
    included).  Each event meets at most one bin row, so the left joins keep
    one row per event, and with both lookups broadcast the events are not
    shuffled."""
    servers, bins = _lookup_sides(bounds, bounds_rows)
    binned = events.join(servers, on="instance_id", how="left").withColumn("_bin", _event_bin())
    joined = binned.join(bins, on=["instance_id", "_bin"], how="left")
    return joined.where(F.col("_epochs").isNull() | _found_epoch().isNull()).select(*events.columns)
