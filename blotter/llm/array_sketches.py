"""Vectorised NumPy implementation of the two similarity join passes that process every word.

Spark interprets higher-order functions element by element, so these passes account for half of the join's cost.
Vectorising them is much cheaper. The sketches use different hashes but produce the same matches.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import similarity_join
from blotter.llm.batches import to_list_array, content, split_batches
from blotter.llm.documents import text_or_empty
from blotter.scratch import store

_SKETCH_SCHEMA = (
    "id bigint, size int, low_bits bigint, high_bits bigint, prefix array<bigint>"
)
# Layout of a word's sort key, from high to low bits: text index, frequency level, word hash.
_TEXT_SHIFT, _LEVEL_SHIFT = 54, 48
_TEXTS_AT_ONCE = 2 ** (64 - _TEXT_SHIFT)
_BYTES_AT_ONCE = 2**19
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def array_sketches(corpus: DataFrame, threshold: Fraction) -> DataFrame:
    """Build similarity sketches in Python workers. Implements the `Sketcher` interface."""
    num_cells = similarity_join.RARITY_CELLS
    text = text_or_empty().cast("binary").alias("text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in split_batches(batches, _BYTES_AT_ONCE):
            np.add.at(
                counts, _hash_words(batch["text"])[0].view(np.int64) & num_cells - 1, 1
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = corpus.select(text).mapInArrow(
        count_words, "cell bigint, count bigint"
    )
    levels = np.array(
        similarity_join.compute_frequency_levels(
            partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count"))
        ),
        np.uint8,
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = range(0, len(batch), _TEXTS_AT_ONCE)
            yield pa.concat_batches(
                [
                    _build_sketches(
                        batch.slice(start, _TEXTS_AT_ONCE), levels, threshold
                    )
                    for start in starts
                ]
            )

    return store(
        similarity_join.explode_lines(corpus)
        .select("id", text)
        .mapInArrow(sketch_batches, _SKETCH_SCHEMA)
    )


def _hash_words(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and the word count per text. Words are hashed together, eight bytes per step."""
    data, offsets = content(pc.binary_join_element_wise(texts, b"", b" "))
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def update_hash(
        state: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        state = state ^ uint64_windows[positions] & _BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        for multiplier in _HASH_MULTIPLIERS:
            state *= multiplier
            state ^= state >> 31
        return state

    lengths = ends - starts
    hashes = update_hash(
        lengths.view(np.uint64) * _HASH_MULTIPLIERS[0], starts, lengths
    )
    bytes_hashed = 8
    pending = np.flatnonzero(lengths > 8)
    while len(pending):
        hashes[pending] = update_hash(
            hashes[pending],
            starts[pending] + bytes_hashed,
            lengths[pending] - bytes_hashed,
        )
        bytes_hashed += 8
        pending = pending[lengths[pending] > bytes_hashed]
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _build_sketches(
    batch: pa.RecordBatch, levels: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Sketch a batch of texts. A single sort orders each text's words rarest first and makes duplicates adjacent."""
    hashes, word_counts = _hash_words(batch["text"])
    text_keys = np.arange(len(batch), dtype=np.uint64) << _TEXT_SHIFT
    word_levels = levels.take(hashes.view(np.int64) & len(levels) - 1).astype(np.uint64)
    keys = np.sort(
        np.repeat(text_keys, word_counts)
        | word_levels << _LEVEL_SHIFT
        | hashes & 2**_LEVEL_SHIFT - 1
    )
    keys = keys.compress(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])

    text_starts = np.searchsorted(keys, text_keys[word_counts > 0])
    sizes = np.diff(text_starts, append=len(keys))
    max_distance = 1 - threshold
    all_bits, high_bits = (
        np.bitwise_xor.reduceat(bit << (keys & 63), text_starts)
        for bit in (1, keys >> 6 & 1)
    )
    lengths = sizes * max_distance.numerator // max_distance.denominator + 1
    prefix_indices = np.arange(lengths.sum()) + np.repeat(
        text_starts - (np.cumsum(lengths) - lengths), lengths
    )
    tokens = (keys[prefix_indices] & 2**_TEXT_SHIFT - 1) >> (_LEVEL_SHIFT - 32)
    return pa.record_batch(
        {
            "id": batch["id"].filter(word_counts > 0),
            "size": sizes.astype(np.int32),
            "low_bits": (all_bits ^ high_bits).view(np.int64),
            "high_bits": high_bits.view(np.int64),
            "prefix": to_list_array(tokens.view(np.int64), lengths),
        }
    )
