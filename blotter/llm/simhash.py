"""Near-duplicate detection with SimHash. Texts are read once; only ids and 64-bit fingerprints are shuffled.

If two fingerprints are within Hamming distance `radius` and their bits are split into `radius` + 1 blocks,
at least one block matches exactly. So fingerprints only need comparing within a *bucket*, whose members agree
on the bits in its `mask`. Oversized buckets are split recursively on their remaining bits in the same way.
Buckets are never truncated, so no matches are lost.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blotter.llm.bit_slices import BITS, cluster_buckets
from blotter.llm.documents import document_key, select_one_per_key, text_or_empty
from blotter.operators.graphs import connected_components
from blotter.operators.joins import join_lookup
from blotter.scratch import store, materialize_with_metrics

SHINGLE_WORDS = 3
RADIUS = 2
# Maximum fingerprints per bucket before it is split, and target number of bucket members per task.
BUCKET_ROWS = 2**14
_ROWS_PER_TASK = 2**18
_HASH_SEED = 42
_HASH_BATCH_SIZE = 2**14


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of `text` as a signed integer. A bit is set if more than half of the shingle hashes set it.

    Only ASCII letters are lowercased. A text shorter than a shingle forms one shingle; one with no words returns 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each input row's `doc_id`, hex `fingerprint` and `component_id` (the minimum id in its component).

    Fingerprints match within Hamming distance `radius`. Null and blank texts have fingerprint zero and are
    matched normally. Rows with duplicate ids are grouped by their own texts, and `component_id` is null only
    if every id in the group is null. Other columns are ignored, and empty input produces empty output.
    `bucket_rows` bounds the work per task and does not affect the result.
    """
    fingerprints = store(_compute_fingerprints(documents, shingle_words))
    return join_lookup(
        fingerprints,
        _find_representatives(fingerprints, radius, bucket_rows),
        ["fingerprint"],
    ).select(
        "document.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group, the one with the minimum id, with all its columns."""
    representatives = _find_representatives(
        _compute_fingerprints(documents, shingle_words), radius, BUCKET_ROWS
    )
    return select_one_per_key(
        documents, document_key(), representatives.select("leader").distinct()
    )


def find_hamming_components(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Add a connected `component` label to a materialised DataFrame of distinct `fingerprint` values."""
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1}.")
    members, max_rows = _assign_buckets(fingerprints, radius, bucket_rows)
    num_tasks = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        math.ceil(max_rows / _ROWS_PER_TASK),
    )
    by_task = members.withColumn(
        "task", F.pmod(F.xxhash64("mask", "bits"), F.lit(num_tasks))
    ).groupBy("task")
    edges = by_task.applyInArrow(
        lambda buckets: _find_spanning_edges(buckets, radius),
        "fingerprint bigint, linked bigint",
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = fingerprints.join(components, "fingerprint", "left")
    return labelled.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprint_text = partial(fingerprint, shingle_words=shingle_words)

    @F.arrow_udf("bigint")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [fingerprint_text(text.as_py()) for text in texts], pa.int64()
            )

    return documents.select(
        document_key().alias("document"),
        fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )


def _find_representatives(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Map each distinct `fingerprint` to `leader`, the minimum document key in its component."""
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = find_hamming_components(distinct, radius, bucket_rows)
    representatives = components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return join_lookup(components, representatives, ["component"]).select(
        "fingerprint", "leader"
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> tuple[DataFrame, int]:
    """Return (`mask`, `bits`) bucket assignments, with oversized buckets split, and an upper bound on the row count."""
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    levels = []
    max_rows = 0
    pending_stats = {"masks": [0], "rows": fingerprints.count()}
    while pending_stats["masks"]:
        max_rows += pending_stats["rows"] * (radius + 1)
        pending = store(pending) if levels else pending
        members = pending.withColumn(
            "mask",
            F.explode(_refine_masks(pending_stats["masks"], radius)[F.col("mask")]),
        )
        members = members.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = members.groupBy("mask", "bits").count()
        can_split = F.bit_count(F.bitwise_not("mask")) > radius
        oversized, pending_stats = materialize_with_metrics(
            sizes.filter((F.col("count") > bucket_rows) & can_split),
            masks=F.collect_set("mask"),
            rows=F.sum("count"),
        )
        levels.append(join_lookup(members, oversized, ["mask", "bits"], "left_anti"))
        pending = join_lookup(members, oversized, ["mask", "bits"], "left_semi")
    return reduce(DataFrame.union, levels), max_rows


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Build a map from each mask to `radius` + 1 child masks, each adding one block of its unset bits."""
    entries = []
    for mask in masks:
        unset_bits = [bit for bit in np.int64(1) << np.arange(BITS) if not bit & mask]
        child_masks = [
            int(reduce(np.bitwise_or, unset_bits[block :: radius + 1], mask))
            for block in range(radius + 1)
        ]
        entries += [
            F.lit(mask).cast("bigint"),
            F.lit(child_masks).cast("array<bigint>"),
        ]
    return F.create_map(entries)


def _find_spanning_edges(buckets: pa.Table, radius: int) -> pa.Table:
    """Return at most one edge per bucket member, enough to connect those within Hamming distance `radius`."""
    sorted_buckets = buckets.sort_by([("mask", "ascending"), ("bits", "ascending")])
    fingerprints, masks, bits = (
        sorted_buckets[name].to_numpy() for name in ("fingerprint", "mask", "bits")
    )
    bucket_ids = np.cumsum(
        np.r_[True, (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])]
    )
    linked = fingerprints[
        cluster_buckets(
            fingerprints.view(np.uint64),
            np.searchsorted(bucket_ids, bucket_ids, "right"),
            radius,
        )
    ]
    return pa.table({"fingerprint": fingerprints, "linked": linked}).filter(
        fingerprints != linked
    )
