"""Store a corpus as a single stream of token ids, in shards that can be queried without decoding them.

Each shard is one Zstandard-compressed Parquet file with a single row: a `WaveletMatrix` of its token ids, and the ids
and lengths of its documents. Spark writes the files, so any storage it supports works, and task retries
leave no duplicates. The shards written by one task form a *part*, and each records its offset within that part.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_divide
from blotter.llm.batches import to_list_array, split_batches
from blotter.llm.documents import document_key, text_or_empty
from blotter.llm.tokenising import Encoder, Encoding
from blotter.llm.wavelet import WaveletMatrix
from blotter.operators.joins import join_lookup, broadcast_if_small
from blotter.session import changed_settings
from blotter.sources.tables import Table

# Target amount of input text per shard and per part.
SHARD_BYTES = 4 * 2**20
PART_BYTES = 256 * 2**20
# Bin size for the range join between positions and shards.
_RANGE_SIZE = 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHARD_SCHEMA = "part int, offset bigint, length bigint, doc_ids array<bigint>, doc_lengths array<bigint>, matrix binary"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TokenShards:
    """The shard directory at `path`. Positions are zero-based offsets into the whole token stream."""

    spark: SparkSession
    path: str

    def write(
        self, documents: DataFrame, encoding: Encoding, shard_bytes: int = SHARD_BYTES
    ) -> int:
        """Overwrite the shards with the encoded `documents`, ordered by `doc_id`, and return the shard count.

        Every row is written, including duplicates. Null ids sort last, and rows that share an id are ordered
        by a hash of their text. A null or empty text encodes to just the end id. A text is never split, so one
        longer than `shard_bytes` produces a larger shard. Extra columns are ignored, and empty input writes no shards.
        """
        texts_df = documents.select(
            document_key().alias("document"),
            text_or_empty().cast("binary").alias("text"),
        )
        total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / PART_BYTES),
        )
        sorted_df = texts_df.repartitionByRange(
            num_partitions, "document"
        ).sortWithinPartitions("document")
        shards = sorted_df.selectExpr(
            "bigint(document.doc_id) as doc_id", "text"
        ).mapInArrow(
            partial(_build_shards, encoding=encoding, shard_bytes=shard_bytes),
            _SHARD_SCHEMA,
        )
        # The JVM and Python hold several off-heap copies of each batch, so limit a batch to one shard's worth of text.
        with changed_settings(
            documents.sparkSession,
            {_ARROW_BATCH_BYTES_KEY: str(min(shard_bytes, PART_BYTES))},
        ):
            return Table(self.path, options=_WRITE_OPTIONS).replace(shards)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens`, and `ids` packed as little-endian uint32."""

        def decode_documents(matrix: WaveletMatrix, shard: dict) -> list:
            lengths = np.array(shard["doc_lengths"], np.int64)
            starts = np.cumsum(lengths) - lengths
            packed_ids = [
                ids.tobytes() for ids in np.split(matrix.values(), starts[1:])
            ]
            return [
                pa.array(shard["doc_ids"], pa.int64()),
                shard["start"] + starts,
                lengths,
                packed_ids,
            ]

        return _query_shards(
            self._shards(),
            decode_documents,
            doc_id="bigint",
            start="bigint",
            n_tokens="bigint",
            ids="binary",
        )

    def counts(self, tokens: list[int]) -> DataFrame:
        """Return the occurrence `count` of each `token`, using two rank queries per bit plane and shard."""
        tokens = sorted(set(tokens))

        def count_tokens(matrix: WaveletMatrix, _: dict) -> list:
            return [
                np.array(tokens, np.int64),
                np.array([matrix.count(token) for token in tokens], np.int64),
            ]

        shard_counts_df = _query_shards(
            self._files().select("matrix"), count_tokens, token="bigint", count="bigint"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of `token`, with the `doc_id` of the containing document."""

        def find_occurrences(matrix: WaveletMatrix, shard: dict) -> list:
            positions = matrix.occurrences(token)
            doc_indices = np.searchsorted(
                np.cumsum(shard["doc_lengths"]), positions, "right"
            )
            return [
                shard["start"] + positions,
                pa.array(shard["doc_ids"], pa.int64()).take(doc_indices),
            ]

        return _query_shards(
            self._shards(), find_occurrences, position="bigint", doc_id="bigint"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the `token` at each distinct `position`, ignoring positions outside the stream."""
        start = F.col("start")
        end = F.col("start") + F.col("length")
        bins = F.sequence(
            floor_divide(start, _RANGE_SIZE), floor_divide(end - 1, _RANGE_SIZE)
        )
        shards = self._shards()
        ranges_df = shards.select("start", "length", F.explode(bins).alias("stretch"))
        query_df = (
            positions.select("position")
            .distinct()
            .withColumn("stretch", floor_divide("position", _RANGE_SIZE))
        )
        matched_df = query_df.join(ranges_df, "stretch").filter(
            (F.col("position") >= start) & (F.col("position") < end)
        )
        by_shard_df = matched_df.groupBy("start").agg(
            F.collect_list("position").alias("positions")
        )

        def read_tokens(matrix: WaveletMatrix, shard: dict) -> list:
            query_positions = np.array(shard["positions"], np.int64)
            return [
                query_positions,
                matrix.access(query_positions - shard["start"]).astype(np.int64),
            ]

        joined_df = shards.select("start", "matrix").join(
            broadcast_if_small(by_shard_df, 8 * F.size("positions")), "start"
        )
        return _query_shards(joined_df, read_tokens, position="bigint", token="bigint")

    def _files(self) -> DataFrame:
        return Table(self.path).read(self.spark, _SHARD_SCHEMA)

    def _shards(self) -> DataFrame:
        """Return the shards with their `start` in the stream. The unpartitioned window sees only one row per part."""
        parts_df = self._files().groupBy("part").agg(F.sum("length").alias("length"))
        part_offset = F.sum("length").over(Window.orderBy("part")) - F.col("length")
        offsets_df = broadcast_if_small(
            parts_df.select("part", part_offset.alias("before")), F.lit(16)
        )
        return join_lookup(self._files(), offsets_df, ["part"]).withColumn(
            "start", F.col("before") + F.col("offset")
        )


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    encoder, offset = Encoder(encoding), 0
    for documents in split_batches(batches, shard_bytes):
        ids, lengths = encoder.encode(documents["text"])
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "length": [len(ids)],
                "doc_ids": to_list_array(documents["doc_id"], [len(documents)]),
                "doc_lengths": to_list_array(lengths, [len(documents)]),
                "matrix": [WaveletMatrix.build(ids).to_bytes()],
            }
        )
        offset += len(ids)
    # The worker is reused across tasks, and Arrow's pool would otherwise retain the word cache's memory.
    del encoder
    pa.default_memory_pool().release_unused()


def _query_shards(
    shards: DataFrame, query_fn: Callable[[WaveletMatrix, dict], list], **columns: str
) -> DataFrame:
    """Apply `query_fn` to each shard's matrix and row. `columns` maps output column names to their types."""

    def query_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (shard,) = batch.slice(i, 1).to_pylist()
                yield pa.record_batch(
                    query_fn(WaveletMatrix.from_bytes(shard["matrix"]), shard),
                    list(columns),
                )

    return shards.mapInArrow(
        query_batches,
        ", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
    )
