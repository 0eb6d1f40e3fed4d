"""Exact deduplication using Grace hash partitioning. Hashes only route texts; equality compares the full text.

1. Pre-aggregate each input batch into one record per distinct text and write the records to spill files.
   Hot keys that still have too many records are randomly repartitioned and pre-aggregated again, recursively.
2. Partition the records into buckets by hash and stream each bucket through a bounded hash table.
3. Spill the records that overflow a table and repartition them with a new seed, until none remain.

Spill files are written to shared storage, so every step tolerates executor loss.
"""

import hashlib
import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.llm.batches import to_list_array
from blotter.llm.documents import select_one_per_key, text_or_empty
from blotter.operators.joins import join_lookup, broadcast_if_small
from blotter.operators.unions import union_all
from blotter.scratch import materialize_with_metrics

TABLE_BYTES = 64 * 2**20
# Per-entry overhead excluding the text, and the fraction of a table that an average bucket should fill.
_ENTRY_BYTES = 256
_TARGET_LOAD_FACTOR = 0.5
# Maximum number of records with the same text to send to one bucket.
RECORDS_PER_TEXT = 4096
_PREAGGREGATED_SCHEMA = "hash bigint, text binary, members array<struct<keep_id: bigint, copies: bigint, id: bigint>>"
# Unresolved records carry `text`; resolved records carry their group's aggregates instead.
_RECORD_SCHEMA = "record bigint, hash bigint, text binary, keep_id bigint, copies bigint, leads boolean, text_sha256 string"


class TextHashTable:
    """A memory-bounded, open-addressing hash table with linear probing that assigns ids to distinct texts.

    The first text is always accepted regardless of size, so every partitioning round makes progress.
    """

    def __init__(self, capacity_bytes: int):
        self.texts: list[bytes] = []
        self._free_bytes = max(capacity_bytes, 1)
        self._slots = array("i", [-1]) * (2 * (capacity_bytes // _ENTRY_BYTES + 1))

    def number(self, text: bytes, text_hash: int) -> int | None:
        """Return the entry id for `text`, inserting it if needed, or None if it is new and the table is full."""
        slot = text_hash % len(self._slots)
        while (entry_id := self._slots[slot]) >= 0:
            if self.texts[entry_id] == text:
                return entry_id
            slot = (slot + 1) % len(self._slots)
        if self._free_bytes <= 0:
            return None
        self._free_bytes -= len(text) + _ENTRY_BYTES
        self._slots[slot] = len(self.texts)
        self.texts.append(text)
        return self._slots[slot]


@dataclass(slots=True)
class _DuplicateGroup:
    leading_record: int
    keep_id: int | None
    text_sha256: str
    copies: int = 0

    def add(self, record_id: int, keep_id: int | None, copies: int) -> None:
        self.copies += copies
        if keep_id is not None and (self.keep_id is None or keep_id > self.keep_id):
            self.leading_record, self.keep_id = record_id, keep_id


def find_exact_duplicates(
    documents: DataFrame, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Among identical texts, the row with the largest id is kept; null text is treated as empty. Exactly one
    row per group is marked `kept`, even if that row is duplicated. A null id is kept only if its group has
    no non-null id. Other columns are ignored, and empty input gives empty output. `table_bytes` limits
    memory per task, apart from one text of arbitrary length, and does not affect the result.
    """
    text = text_or_empty().cast("binary")
    doc_id = F.col("doc_id").cast("bigint")
    member = named_struct(
        keep_id=doc_id, copies=F.lit(1).cast("bigint"), id=doc_id
    ).alias("member")
    rows = documents.select(F.xxhash64(text).alias("hash"), text.alias("text"), member)
    return _assign_groups(rows, table_bytes).toDF(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    kept_keys = (
        find_exact_duplicates(documents, table_bytes)
        .filter("kept")
        .select(F.struct("doc_id", "text_sha256"))
    )
    key = named_struct(
        doc_id=F.col("doc_id").cast("bigint"), text_sha256=F.sha2(text_or_empty(), 256)
    )
    return select_one_per_key(documents, key, kept_keys)


def _unresolved_bytes() -> Column:
    return F.sum(F.length("text").cast("bigint") + _ENTRY_BYTES)


def _assign_groups(
    rows: DataFrame, table_bytes: int, row_count: float = math.inf
) -> DataFrame:
    """Return the id of each `member` (a document or pre-aggregated record) as `record`, with its group's aggregates."""
    preaggregated = rows.mapInArrow(
        _preaggregate_batches, _PREAGGREGATED_SCHEMA
    ).withColumns(
        {
            "record": F.monotonically_increasing_id(),
            "members": F.sort_array("members", asc=False),
        }
    )
    spilled, metrics = materialize_with_metrics(preaggregated, size=_unresolved_bytes())
    copies = F.aggregate(
        "members.copies", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    records = spilled.select(
        "record",
        "hash",
        "text",
        F.col("members")[0].keep_id.alias("keep_id"),
        copies.alias("copies"),
    )

    hot_keys = spilled.groupBy("hash").count().filter(F.col("count") > RECORDS_PER_TEXT)
    hot_keys, skew_metrics = materialize_with_metrics(hot_keys, records=F.sum("count"))
    hot_results = []
    # Texts too long to share a batch cannot be pre-aggregated, so they stream through their bucket instead.
    if 0 < (skew_metrics["records"] or 0) < row_count:
        hot_hashes = broadcast_if_small(hot_keys.select("hash"), F.lit(8))
        hot_records, records = (
            join_lookup(records, hot_hashes, ["hash"], how)
            for how in ("left_semi", "left_anti")
        )
        repartitioned = hot_records.repartition(
            math.ceil(skew_metrics["records"] / RECORDS_PER_TEXT), "record"
        )
        hot_members = repartitioned.selectExpr(
            "hash", "text", "struct(keep_id, copies, record as id) as member"
        )
        hot_results.append(
            _assign_groups(hot_members, table_bytes, skew_metrics["records"])
        )
    unresolved = records.selectExpr(
        "*", "boolean(null) as leads", "string(null) as text_sha256"
    )
    resolved = union_all(
        _settle(unresolved, metrics["size"] or 0, table_bytes), *hot_results
    )

    members = spilled.select("record", F.posexplode("members.id").alias("place", "id"))
    return members.join(resolved, "record").selectExpr(
        "id as record",
        "keep_id",
        "copies",
        "leads and place = 0 as leads",
        "text_sha256",
    )


def _settle(
    records: DataFrame, size: int, table_bytes: int, level: int = 0
) -> DataFrame:
    """Resolve each record to its group's aggregates. `size` is the total size of `records` in bytes."""
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        parallelism, math.ceil(size / (table_bytes * _TARGET_LOAD_FACTOR))
    )
    repartitioned = records.repartition(num_buckets, F.xxhash64("hash", F.lit(level)))
    processed = repartitioned.mapInArrow(
        partial(_deduplicate_bucket, table_bytes=table_bytes), _RECORD_SCHEMA
    )
    spilled, metrics = materialize_with_metrics(processed, size=_unresolved_bytes())
    if not metrics["size"]:
        return spilled
    overflow = spilled.filter("text_sha256 is null")
    return spilled.filter("text_sha256 is not null").union(
        _settle(overflow, metrics["size"], table_bytes, level + 1)
    )


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one record per distinct text, listing the members that share it."""
    for batch in batches:
        entry_ids = _assign_entry_ids(
            batch, TextHashTable(batch.nbytes + batch.num_rows * _ENTRY_BYTES)
        )
        sort_indices = np.argsort(entry_ids)
        group_sizes = np.bincount(entry_ids)
        distinct = batch.select(["hash", "text"]).take(
            sort_indices[np.cumsum(group_sizes) - 1]
        )
        yield distinct.append_column(
            "members", to_list_array(batch["member"].take(sort_indices), group_sizes)
        )


def _assign_entry_ids(batch: pa.RecordBatch, table: TextHashTable) -> list[int | None]:
    return [
        table.number(text.as_py(), text_hash)
        for text, text_hash in zip(batch["text"], batch["hash"].to_pylist())
    ]


def _deduplicate_bucket(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resolve the records whose texts fit in the bucket's hash table, and pass the overflow through unchanged.

    A full table still matches its existing entries, so a group is either fully resolved or fully passed through.
    """
    table = TextHashTable(table_bytes)
    groups = []
    resolved_batches = []
    for batch in batches:
        entry_ids = _assign_entry_ids(batch, table)
        columns = batch.select(["record", "keep_id", "copies"]).to_pydict().values()
        group_by_record = {}
        for entry_id, record_id, keep_id, copies in zip(entry_ids, *columns):
            if entry_id == len(groups):
                groups.append(
                    _DuplicateGroup(
                        record_id,
                        keep_id,
                        hashlib.sha256(table.texts[entry_id]).hexdigest(),
                    )
                )
            if entry_id is not None:
                groups[entry_id].add(record_id, keep_id, copies)
                group_by_record[record_id] = groups[entry_id]
        resolved_batches.append((group_by_record, batch.schema))
        yield batch.filter(
            pa.array([entry_id is None for entry_id in entry_ids], pa.bool_())
        )
    for group_by_record, schema in resolved_batches:
        yield pa.RecordBatch.from_pylist(
            [_build_resolved_record(*item) for item in group_by_record.items()], schema
        )


def _build_resolved_record(record_id: int, group: _DuplicateGroup) -> dict:
    return {
        "record": record_id,
        "keep_id": group.keep_id,
        "copies": group.copies,
        "leads": record_id == group.leading_record,
        "text_sha256": group.text_sha256,
    }
