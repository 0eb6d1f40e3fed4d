"""Encode Arrow text arrays as token ids within a Spark task, using the `tokenizers` library."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm.batches import to_list_array

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# A task clears its cache of encoded words once it exceeds this size.
_MEMORY_BYTES = 64 * 2**20
# Uncached words are encoded in batches of this size, joined into one text with a separator.
_WORDS_PER_CALL, _SEPARATOR = 256, "\x00"
_PROBE_TEXT = " One TWO,\tthree's\n\n4 five...six!?  "


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON `definition` and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Encoding":
        """Load a tokenizer file. With `by_word`, a task encodes each distinct word once, which is many times faster.

        That is only correct for a tokenizer that lowercases, drops whitespace, and uses no context across whitespace
        or from a letter to following punctuation. This is validated with a probe text.
        """
        encoding = cls(Path(path).read_text("utf-8"), end_id, by_word)
        if by_word:
            encoder = Encoder(encoding)
            probe = pa.array([_PROBE_TEXT])
            if encoder.word_by_word(probe) != encoder.text_by_text(probe):
                raise ValueError(
                    f"The tokenizer {path} minds case or white space, so it cannot work by word."
                )
        return encoding


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """Load the tokenizer once per worker, since reloading it for each task would keep growing the worker's memory."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    def __init__(self, encoding: Encoding):
        self._encoding = encoding
        self._tokenizer = _load_tokenizer(encoding.definition)
        self._separator = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        self._forget()

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts`, with the end id after each text, and the id count per text."""
        texts = pa.array(
            [text.as_py().decode(errors="replace") for text in texts], pa.string()
        )
        ids = (
            self.word_by_word(texts)
            if self._encoding.by_word
            else self.text_by_text(texts)
        )
        lengths = ids.value_lengths().to_numpy().astype(np.int64)
        return (
            np.insert(
                ids.flatten().to_numpy(), np.cumsum(lengths), self._encoding.end_id
            ),
            lengths + 1,
        )

    def text_by_text(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            _TOKEN_IDS_TYPE,
        )

    def word_by_word(self, texts: pa.StringArray) -> pa.ListArray:
        words = pc.ascii_split_whitespace(self._simplified(texts))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _simplified(self, texts: pa.StringArray) -> pa.StringArray:
        """Lowercase texts and split punctuation from letters, giving fewer distinct words but the same token ids.

        Texts with special tokens or combining marks are left as is: the tokens would break and marks could recompose.
        """
        special_tokens = [
            rf"\Q{token.content}\E"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(texts), r"([a-z])([[:punct:]])", r"\1 \2"
        )
        return pc.if_else(
            pc.match_substring_regex(texts, "|".join([r"\pM", *special_tokens])),
            texts,
            normalized,
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct `words`. Cache misses are encoded and appended as a zero-copy chunk."""
        if self._remembered.nbytes > _MEMORY_BYTES:
            self._forget()
        # Build the hash table on the smaller side, the requested words.
        word_indices = pc.index_in(self._remembered["word"], words)
        cached_ids = self._remembered["ids"].filter(word_indices.is_valid())
        take_indices = np.full(len(words), -1)
        take_indices[word_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = words.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(cached_ids) + np.arange(len(misses))
        encoded = [
            self._encode_words(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        new_ids = pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()
        self._remembered = pa.concat_tables(
            [self._remembered, pa.table({"word": misses, "ids": new_ids})]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_indices)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode `words` in one tokenizer call, falling back to one call per word if the separator is ambiguous."""
        joined = "".join(f"{word} {_SEPARATOR} " for word in words.to_pylist())
        ids = np.array(
            self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids,
            np.uint32,
        )
        separator_indices = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(separator_indices) != len(words):
            return self.text_by_text(words)
        return to_list_array(
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _forget(self) -> None:
        self._remembered = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )
