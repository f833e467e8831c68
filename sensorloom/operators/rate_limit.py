"""Fixed-window rate limiting with windows anchored on arrivals instead of aligned to the clock.

A sender's window opens at its first arrival after the previous window ends, so each window depends on
all earlier ones, forming a chain. A regular sender's chain is traversed sequentially after one shuffle.
The chain of a hot sender, or of the whole fleet, is computed in parallel with the same exact result.

A *span* is a link in the chain: if a window starts at ``opens``, the chain continues with the first
arrival at or after ``closes``. Each distinct arrival time starts as a span of one window. A hot sender's
spans are partitioned into time blocks, and each block is condensed to one long span per possible entry
point. Solving this much smaller problem recursively gives the actual entry point of each block, and all
blocks are then traversed in parallel.
"""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    transform,
    when,
)

from sensorloom.functions.times import (
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
    to_micros,
)
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.skew import skew_safe_join, split_hot_keys
from sensorloom.scratch import materialize

ARRIVAL_COLUMNS = ("sender", "arrival_ts", "message_seq")
ARRIVAL_ORDER = ("arrival_ts", "message_seq")
WINDOW_KEY = ("sender", "window_start")

# Number of sub-blocks merged into each block. Each contributes at most one span per microsecond of a
# window, which bounds the block size regardless of traffic.
_FAN_IN = 16

# The origin precedes year 1, so that a sufficiently large block contains every arrival.
_BLOCK_ORIGIN = -(2**56)


def judged(
    arrivals: DataFrame, limit: int, window: timedelta, at_most: int | None = None
) -> DataFrame:
    """Add ``window_start`` and an ``admitted`` flag that is true for the first ``limit`` arrivals of each window.

    Keep the input narrow, as it may be scanned more than once. ``at_most`` is an upper bound on rows per sender.
    """
    window_micros = to_micros(window)
    with_micros = arrivals.withColumn("_at", epoch_micros(col("arrival_ts")))
    regular, hot = split_hot_keys(with_micros, ["sender"], at_most=at_most)
    result = _admit_regular_senders(regular, window_micros, limit)
    if hot is not None:
        result = result.unionByName(
            _admit_by_cutoff(
                materialize(_assign_hot_sender_windows(hot, window_micros)), limit
            )
        )
    return result.select(
        *arrivals.columns,
        from_epoch_micros(col("opens")).alias("window_start"),
        "admitted",
    )


def get_open_window_state(
    decisions: DataFrame, window: timedelta, latest_micros: int
) -> DataFrame:
    """Return the admitted arrivals of the windows that are still open at ``latest_micros``.

    This is all the state the rate limiter needs: prepended to the next batch, these arrivals reopen
    the same windows and consume the same quota.
    """
    is_open = epoch_micros(col("window_start")) > latest_micros - to_micros(window)
    return decisions.filter(col("admitted") & is_open).select(*ARRIVAL_COLUMNS)


def summarize_windows(arrivals: DataFrame, limit: int, window: timedelta) -> DataFrame:
    """Return the admitted and refused counts and the first refused message for each sender and window."""
    refused = when(~col("admitted"), struct(*ARRIVAL_ORDER))
    return (
        judged(arrivals, limit, window)
        .groupBy(*WINDOW_KEY)
        .agg(
            count_if("admitted").alias("admitted"),
            count(refused).alias("refused"),
            F.min(refused)["message_seq"].alias("first_refused_seq"),
        )
    )


def _admit_regular_senders(
    arrivals: DataFrame, window_micros: int, limit: int
) -> DataFrame:
    """Add ``opens`` (the start of each arrival's window) and ``admitted`` for low-volume senders."""
    other_columns = [
        name
        for name in arrivals.columns
        if name not in ("sender", "_at", "message_seq")
    ]
    sorted_arrivals = sort_array(
        collect_list(struct("_at", "message_seq", *other_columns))
    )
    opens = _find_covering_span_starts(
        col("row._at"), transform("row._at", lambda ts: ts + window_micros)
    )
    admitted = transform(
        "opens", lambda start, index: ~start.eqNullSafe(get("opens", index - limit))
    )
    by_sender = (
        arrivals.groupBy("sender")
        .agg(sorted_arrivals.alias("row"))
        .withColumn("opens", opens)
    )
    exploded = by_sender.withColumn("admitted", admitted).select(
        "sender", inline(arrays_zip("row", "opens", "admitted"))
    )
    return exploded.select("sender", "row.*", "opens", "admitted")


def _admit_by_cutoff(windowed: DataFrame, limit: int) -> DataFrame:
    """Add ``admitted`` by comparing each arrival with the one that reached its window's limit, if any."""
    sort_key = struct(*ARRIVAL_ORDER)
    window_key = ["sender", "opens"]
    cutoffs = top_n_per_key(
        windowed, window_key, ARRIVAL_ORDER, limit, "_place"
    ).filter(col("_place") == limit)
    joined = skew_safe_join(
        windowed, cutoffs.select(*window_key, sort_key.alias("cut_off")), window_key
    )
    return joined.withColumn(
        "admitted", coalesce(sort_key <= col("cut_off"), lit(True))
    ).drop("cut_off")


def _assign_hot_sender_windows(arrivals: DataFrame, window_micros: int) -> DataFrame:
    """Add ``opens`` (the start of each arrival's window) for senders with any number of arrivals."""
    arrival_times = materialize(
        arrivals.select("sender", col("_at").alias("opens")).distinct()
    )
    window_starts = _filter_chained_spans(
        arrival_times.withColumn("closes", col("opens") + window_micros),
        window_micros,
        window_micros * _FAN_IN,
    )

    # Binned range join: a window overlaps two clock-aligned slots of its own length, and a slot at most two windows.
    slot = floor_to_multiple(col("opens"), window_micros)
    slots = window_starts.withColumn(
        "_slot", explode(array(slot, slot + window_micros))
    )
    candidates = arrivals.withColumn(
        "_slot", floor_to_multiple(col("_at"), window_micros)
    ).join(slots, ["sender", "_slot"])
    return candidates.filter(
        (col("_at") - col("opens")).between(0, window_micros - 1)
    ).drop("_slot")


def _filter_chained_spans(
    spans: DataFrame, window_micros: int, block_micros: int
) -> DataFrame:
    """Return the ``sender`` and ``opens`` of the spans that are on their sender's chain."""
    regular, hot = split_hot_keys(spans, ["sender"])
    regular_starts = _traverse_chain(regular, "sender")
    if hot is None:
        return regular_starts

    block_start = (
        floor_to_multiple(col("opens") - _BLOCK_ORIGIN, block_micros) + _BLOCK_ORIGIN
    ).alias("block")
    blocks = hot.select("*", block_start)
    entry_spans = _filter_chained_spans(
        materialize(_condense_spans(blocks, window_micros)),
        window_micros,
        block_micros * _FAN_IN,
    )
    entry_points = entry_spans.select(
        "sender", block_start, col("opens").alias("entry")
    )
    reachable = blocks.join(entry_points, ["sender", "block"]).filter(
        col("opens") >= col("entry")
    )
    return regular_starts.unionByName(_traverse_chain(reachable, "sender", "block"))


def _collect_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        sort_array(collect_list(struct("opens", "closes"))).alias("span")
    )


def _traverse_chain(spans: DataFrame, *keys: str) -> DataFrame:
    """Traverse each group's chain, starting from its earliest span."""
    visited = array_distinct(
        _find_covering_span_starts(col("span.opens"), col("span.closes"))
    )
    # The result is joined back to its source. The alias avoids an ambiguous self-join on sender.
    return _collect_spans(spans, *keys).select(
        col("sender").alias("sender"), explode(visited).alias("opens")
    )


def _find_covering_span_starts(opens: Column, closes: Column) -> Column:
    """For each of a group's sorted spans, return the ``opens`` of the span on the chain that covers it."""

    # Define the UDF locally so that it is pickled by value and executors do not need this package installed.
    @pandas_udf("array<bigint>")
    def covering_starts_udf(
        opens_batch: pd.Series, closes_batch: pd.Series
    ) -> pd.Series:
        def traverse_group(opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
            next_index = np.searchsorted(opens, closes).tolist()
            chain = [0]
            while chain[-1] < len(next_index):
                chain.append(next_index[chain[-1]])
            return np.repeat(opens[chain[:-1]], np.diff(chain))

        return pd.Series(map(traverse_group, opens_batch, closes_batch), dtype=object)

    return covering_starts_udf(opens, closes)


def _condense_spans(spans: DataFrame, window_micros: int) -> DataFrame:
    """Condense each block to one span per possible entry point, covering the chain through the whole block.

    An earlier window extends less than one window length into a block, so the chain enters either at an
    arrival within that length or at the first one after it.
    """

    @pandas_udf("array<array<bigint>>")
    def condense_udf(
        block_starts: pd.Series, opens_batch: pd.Series, closes_batch: pd.Series
    ) -> pd.Series:
        def condense_block(
            block_start: int, opens: np.ndarray, closes: np.ndarray
        ) -> list[list[int]]:
            next_index = np.searchsorted(opens, closes)
            entry_indices = np.arange(
                min(np.searchsorted(opens, block_start + window_micros) + 1, len(opens))
            )
            exit_indices = entry_indices.copy()
            while (has_next := next_index[exit_indices] < len(opens)).any():
                exit_indices[has_next] = next_index[exit_indices[has_next]]
            return np.column_stack(
                [opens[entry_indices], closes[exit_indices]]
            ).tolist()

        return pd.Series(
            map(condense_block, block_starts, opens_batch, closes_batch), dtype=object
        )

    condensed_span = explode(condense_udf("block", "span.opens", "span.closes")).alias(
        "crossing"
    )
    condensed = _collect_spans(spans, "sender", "block").select(
        "sender", condensed_span
    )
    return condensed.select(
        "sender", col("crossing")[0].alias("opens"), col("crossing")[1].alias("closes")
    )
