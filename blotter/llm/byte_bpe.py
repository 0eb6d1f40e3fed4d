"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Documents are grouped into blocks of bounded size, each with a dictionary of its distinct words. A fold over
each dictionary word's bytes applies the ranked merges, which are looked up in a literal map. A document's token
ids are the concatenated ids of its words. There is no shuffle, so neither skew from frequent words nor a growing
vocabulary can overload a task. Python only handles pre-tokenisation and dictionary encoding.
"""

import base64
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.llm.batches import to_list_array, content, split_batches
from blotter.llm.documents import text_or_empty
from blotter.llm.expressions import bind, json_literal, create_literal_row
from blotter.llm.merges import (
    SPLIT_PATTERN,
    Vocabulary,
    apply_bpe_merges,
    build_rank_buckets,
)
from blotter.llm.seams import MergeBoundaries

BLOCK_BYTES = 32 * 2**20
_CHUNK_BATCH_SIZE = 512
_BLOCK_SCHEMA = "words array<array<tinyint>>, documents array<struct<doc_id: bigint, words: array<int>>>"
# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"


def encode(
    documents: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenise documents, returning `doc_id`, the token `ids` and `packed_ids` for each row, in input order.

    `packed_ids` holds the same ids as unsigned 32-bit little-endian integers, the format that trainers read.
    No special tokens are added. Null and empty texts yield no tokens; null doc ids and duplicate rows pass through.
    Invalid UTF-8 is replaced with U+FFFD. Extra columns are ignored, and empty input gives empty output.
    `block_bytes` bounds task memory, apart from one text of any length, and does not affect the result.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    pre_tokenizer = _PreTokenizer(vocabulary)
    blocks_df = texts_df.mapInArrow(
        lambda batches: map(pre_tokenizer.block, split_batches(batches, block_bytes)),
        _BLOCK_SCHEMA,
    )
    packed_id_lookup = _string_array_literal(
        rank.to_bytes(4, "little") for rank in range(len(vocabulary.pieces))
    )

    def encode_block(ids_by_word: Column) -> Column:
        def encode_document(document: Column, packed_words: Column) -> Column:
            ids = F.flatten(
                F.transform(document.words, lambda word_index: ids_by_word[word_index])
            )
            return named_struct(
                doc_id=document.doc_id,
                ids=ids,
                packed_ids=_concat_by_index(packed_words, document.words),
            )

        packed_words = F.transform(
            ids_by_word, lambda ids: _concat_by_index(packed_id_lookup, ids)
        )
        return bind(
            packed_words,
            lambda bound: F.transform(
                "documents", lambda document: encode_document(document, bound)
            ),
        )

    blocks_df = blocks_df.withColumn(
        "ranks",
        create_literal_row(
            documents.sparkSession, build_rank_buckets(vocabulary)
        ).scalar(),
    )
    encoded_df = blocks_df.select(
        F.inline(
            bind(
                apply_bpe_merges(F.col("words"), F.col("ranks"), vocabulary),
                encode_block,
            )
        )
    )
    return encoded_df.withColumn("packed_ids", F.col("packed_ids").cast("binary"))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; an out-of-vocabulary id raises an error."""
    return _concat_by_index(_string_array_literal(vocabulary.pieces), ids).cast(
        "binary"
    )


def _string_array_literal(values: Iterable[bytes]) -> Column:
    # Casts between binary and string preserve the bytes, and only strings can be concatenated in linear time.
    return json_literal(
        [base64.b64encode(value).decode() for value in values], "array<binary>"
    ).cast("array<string>")


def _concat_by_index(lookup: Column, indices: Column) -> Column:
    return F.array_join(F.transform(indices, lambda index: lookup[index]), "")


def _split_at_offsets(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the values delimited by `offsets` at `split_points`.

    Return the dictionary-encoded parts and the number of parts before each offset.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_start[split_points] = is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    parts = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
    )
    return parts.dictionary_encode(), np.searchsorted(starts, offsets)


class _PreTokenizer:
    """Splits texts into chunks, distinct chunks into words, and words at boundaries that no token can span."""

    def __init__(self, vocabulary: Vocabulary):
        self._pattern = regex.compile(vocabulary.pattern)
        self._seams = MergeBoundaries(vocabulary)

    def block(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Dictionary-encode a batch into one row: the distinct words, and each document as indices into them."""
        words, word_indices = self._spell(batch["text"])
        # Free memory for the JVM, which processes the block while this worker is idle.
        pa.default_memory_pool().release_unused()
        documents = pa.StructArray.from_arrays(
            [batch["doc_id"], word_indices], ["doc_id", "words"]
        )
        return pa.record_batch(
            {
                "words": to_list_array(words, [len(words)]),
                "documents": to_list_array(documents, [len(documents)]),
            }
        )

    def _spell(self, texts: pa.BinaryArray) -> tuple[pa.ListArray, pa.ListArray]:
        data, offsets = content(texts)
        chunks, chunk_offsets = _split_at_offsets(
            data, offsets, self._sure_word_starts(data)
        )
        matches = self._matches(chunks.dictionary)
        data, offsets = content(matches.values)
        words, word_offsets = _split_at_offsets(
            data, offsets, self._seams.never_closed(data, offsets)
        )

        indices_by_chunk = to_list_array(
            words.indices, np.diff(word_offsets[matches.offsets])
        ).take(chunks.indices)
        data, offsets = content(words.dictionary)
        indices_by_text = pa.ListArray.from_arrays(
            indices_by_chunk.offsets.take(chunk_offsets), indices_by_chunk.values
        )
        return pa.ListArray.from_arrays(offsets, data.view(np.int8)), indices_by_text

    def _sure_word_starts(self, data: np.ndarray) -> np.ndarray:
        """Find safe split points: with the default pattern, a space not followed by whitespace starts a word."""
        if self._pattern.pattern != SPLIT_PATTERN:
            return np.array([], int)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        return spaces[
            ~np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))[data[1:][spaces]]
        ]

    def _matches(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Return the regex matches in each chunk, working in batches to limit the number of Python objects."""
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE].to_numpy(False)
            for start in range(0, len(chunks) + 1, _CHUNK_BATCH_SIZE)
        )
        matches = (
            [self._pattern.findall(chunk.decode(errors="replace")) for chunk in batch]
            for batch in batches
        )
        return pa.concat_arrays(
            [pa.array(words, pa.list_(pa.binary())) for words in matches]
        )
