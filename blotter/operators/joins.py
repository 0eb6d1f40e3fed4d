"""Join helpers for skewed keys and large history tables."""

from bisect import bisect_left
from collections.abc import Sequence
from heapq import nlargest
from itertools import accumulate, chain, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotter.functions.times import epoch_micros
from blotter.operators.versions import get_first_row_per_key
from blotter.scratch import materialize_with_metrics

Bounds = tuple[int, int] | None

# Maximum number of key hashes to broadcast. Their hash table takes less than 64 MB.
BROADCAST_KEYS = 1_000_000
# Maximum size of a broadcast lookup table, and the per-row overhead used to estimate that size.
BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32
# Histogram buckets per batch, and the maximum number of range predicates of each kind (sparse and dense).
_CELLS, _RANGES = 1024, 24
# Per non-integer type: a conversion to an integer ordinal, and a SQL template that converts it back to a literal.
_ORDINAL_CONVERTERS = {
    "date": (F.unix_date, "date_from_unix_date({})"),
    "timestamp_ntz": (
        epoch_micros,
        "timestampadd(microsecond, {}, timestamp_ntz'1970-01-01 00:00:00')",
    ),
}


def broadcast_if_small(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint if its measured size is within the limit."""
    materialized, metrics = materialize_with_metrics(
        rows, size=F.sum(row_bytes + _ROW_OVERHEAD_BYTES)
    )
    return (
        F.broadcast(materialized)
        if (metrics["size"] or 0) <= BROADCAST_BYTES
        else materialized
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from a
    shuffle and nothing downstream relies on the output partitioning. Packing the join keys into a
    struct guarantees both, so skew join handling always applies.
    """
    join_key = F.struct(*keys).alias("_key")
    joined = (
        rows.select(join_key, "*")
        .drop(*keys)
        .join(lookup.select(join_key, "*").drop(*keys), "_key", how)
    )
    lookup_cols = [
        name for name in joined.columns if name not in {"_key", *rows.columns}
    ]
    return joined.select("_key.*", "*").select(*rows.columns, *lookup_cols)


class BatchKeyFilter:
    """Filter that prunes a large history table to the rows that may match a batch's keys.

    The batch is bucketed by `along`, an integer, date or timestamp column (the first key by default) that should
    increase over time. Its values are covered by a few literal range predicates that exclude the widest gaps, so a
    history sorted by that column can skip the data between late-arriving and recent rows. For an integer column,
    pass a known minimum and maximum as `bounds` to save a scan of the batch.

    Rows in those ranges are then filtered without a shuffle, using a broadcast semi join on key hashes. If there
    are too many hashes to broadcast, the join applies only to the sparse ranges, where it is most selective.
    """

    def __init__(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        along: str | None = None,
        bounds: Bounds = None,
    ):
        self._along = along = along or keys[0]
        dtypes = dict(batch.dtypes)
        to_ordinal, self._literal = _ORDINAL_CONVERTERS.get(
            dtypes[along], (F.col, "{}")
        )
        buckets = sorted(
            _cells(batch, to_ordinal(along), bounds), key=lambda bucket: bucket.rows
        )
        sizes = [bucket.rows for bucket in buckets]
        if sum(sizes) > BROADCAST_KEYS:
            sizes = sizes[: bisect_left(sizes, sum(sizes) / len(sizes))]
        num_sparse = sum(total <= BROADCAST_KEYS for total in accumulate(sizes))
        self._sparse = _build_covering_ranges(buckets[:num_sparse])
        self._dense = _build_covering_ranges(buckets[num_sparse:])
        self._hash = F.xxhash64(*[F.col(key).cast(dtypes[key]) for key in keys])
        self._in_dense = self._meets(self._dense, along, along)
        self._touched = batch.filter(F.col(along).isNotNull() & ~self._in_dense).select(
            self._hash.alias("_touched")
        )

    def meets(self, start: str, end: str, margin: int = 0) -> Column:
        """Check whether the interval between columns `start` and `end` overlaps any batch range padded by `margin`."""
        return self._meets(
            [(low - margin, high + margin) for low, high in self._sparse + self._dense],
            start,
            end,
        )

    def candidates(self, history: DataFrame) -> DataFrame:
        """Return a superset of the `history` rows that match a batch key, without range filtering."""
        return history if self._dense else self._with_sparse_keys(history)

    def candidates_in_range(self, history: DataFrame) -> DataFrame:
        """Return a range-filtered superset of the `history` rows that match a batch key. `along` must be a key column."""
        in_sparse = (
            self._meets(self._sparse, self._along, self._along) & ~self._in_dense
        )
        return history.filter(self._in_dense).union(
            self._with_sparse_keys(history.filter(in_sparse))
        )

    def _with_sparse_keys(self, history: DataFrame) -> DataFrame:
        return history.join(
            F.broadcast(self._touched), self._hash == F.col("_touched"), "left_semi"
        )

    def _meets(self, ranges: list[tuple[int, int]], start: str, end: str) -> Column:
        to_literal = self._literal.format
        predicates = [
            f"(`{end}` >= {to_literal(low)} and `{start}` <= {to_literal(high)})"
            for low, high in ranges
        ]
        return F.expr(" or ".join(predicates) or "false")


def _cells(batch: DataFrame, position: Column, bounds: Bounds) -> list[Row]:
    """Bin `position` into about `_CELLS` equal-width buckets; return `low`, `high` and `rows` for the non-empty ones."""
    low, high = bounds or batch.agg(F.min(position), F.max(position)).first()
    if low is None:
        return []
    bucket = F.call_function("div", position, F.lit((high - low) // _CELLS + 1))
    by_bucket = batch.filter(position.isNotNull()).groupBy(bucket)
    return by_bucket.agg(
        F.min(position).alias("low"),
        F.max(position).alias("high"),
        F.count("*").alias("rows"),
    ).collect()


def _build_covering_ranges(cells: list[Row]) -> list[tuple[int, int]]:
    """Merge histogram buckets into at most `_RANGES` covering ranges, split at the widest gaps."""
    if not cells:
        return []
    cells = sorted(cells, key=lambda bucket: bucket.low)
    gaps = [(left.high, right.low) for left, right in pairwise(cells)]
    widest_gaps = sorted(nlargest(_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    boundaries = [cells[0].low, *chain.from_iterable(widest_gaps), cells[-1].high]
    return list(zip(boundaries[::2], boundaries[1::2]))


def prune_history(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], bounds: Bounds = None
) -> DataFrame:
    """Prune `history` to the rows that may match a key in `batch`."""
    return BatchKeyFilter(batch, keys, bounds=bounds).candidates_in_range(history)


def filter_new_records(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `history`."""
    existing_keys = prune_history(history.select(*keys), batch, keys).distinct()
    return join_lookup(batch, existing_keys, keys, "left_anti")


def deduplicate_new_records(
    batch: DataFrame,
    history: DataFrame | None,
    keys: Sequence[str],
    bounds: Bounds = None,
) -> DataFrame:
    """Deduplicate `batch` by key and drop keys already in `history`, which is assumed to have unique keys.

    `bounds` is passed to the `BatchKeyFilter`, which is not built if there is no history yet.
    """
    deduplicated = get_first_row_per_key(batch, keys, *keys)
    if history is None:
        return deduplicated
    return deduplicated.join(
        prune_history(history.select(*keys), batch, keys, bounds),
        list(keys),
        "left_anti",
    )
