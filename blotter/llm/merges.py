"""A byte-level BPE vocabulary, and a column expression that applies its ranked merges to words using a fold.

The fold's state is an array of packed 64-bit *entries*, one per token in the word. From high bits to low, an entry
holds the rank of the token's merge with the next token, its position, and its id. The minimum entry is therefore the
next merge, and a merge updates only two entries. Both ends are padded with a boundary id that never merges. Once no
merge applies, the entries are unpacked to plain ids and the remaining steps are no-ops.
"""

import base64
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.expressions import bind, json_literal

# The standard pre-tokenisation regex for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Up to this many tokens, merging one pair per step is cheaper and gives the same result.
_SHORT_WORD_BYTES = 128
_PLACE_SHIFT = 24
_RANK_SHIFT = 32
_BUCKET_SHIFT = 6
_NO_MERGE = 2**62

# Maps a pair of token ids to the rank bits of their merge.
_RankFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id. A token's id is also the rank of the merge that produces it."""

    pieces: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        tokens = {
            int(rank): token
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(f"The ranks in {path} must run from 0 without gaps.")
        return cls(
            tuple(base64.b64decode(tokens[rank]) for rank in range(len(tokens))),
            pattern,
        )

    @cached_property
    def ranks(self) -> Mapping[bytes, int]:
        return {token: rank for rank, token in enumerate(self.pieces)}

    @cached_property
    def merges(self) -> Mapping[int, tuple[int, int]]:
        """The merge pair of each multi-byte token, keyed by rank. See `halves`."""
        return {
            rank: self.halves(rank)
            for rank, token in enumerate(self.pieces)
            if len(token) > 1
        }

    def halves(self, rank: int) -> tuple[int, int]:
        """Return the two token ids merged at `rank`, found by applying the earlier merges to the token's bytes."""
        parts = [bytes([byte]) for byte in self.pieces[rank]]
        while len(parts) > 2:
            min_rank, index = min(
                (self.ranks.get(left + right, rank), index)
                for index, (left, right) in enumerate(pairwise(parts))
            )
            if min_rank >= rank:
                raise ValueError(
                    f"Token {rank} is not the merge of two earlier ones, so this is no BPE vocabulary."
                )
            parts[index : index + 2] = [self.pieces[min_rank]]
        return self.ranks[parts[0]], self.ranks[parts[1]]


def build_rank_buckets(vocabulary: Vocabulary) -> list[dict[int, int] | None]:
    """Build a lookup from merge pair to rank bits, split into small maps because Spark map lookups are linear scans.

    A pair's bucket and left id determine its right id, so the left id alone is a sufficient key.
    """
    bucket_mask = _bucket_mask(vocabulary)
    buckets = [{} for _ in range(bucket_mask + 1)]
    for rank, (left, right) in vocabulary.merges.items():
        buckets[(left << _BUCKET_SHIFT ^ right) & bucket_mask][left] = (
            rank << _RANK_SHIFT
        )
    return [bucket or None for bucket in buckets]


def apply_bpe_merges(
    words: Column, buckets_json: Column, vocabulary: Vocabulary
) -> Column:
    """Encode each word in an array of byte arrays as token ids, given the output of `build_rank_buckets` as JSON."""
    boundary_id = F.lit(len(vocabulary.pieces)).cast("bigint")
    byte_ids = json_literal(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
    )
    bucket_mask = _bucket_mask(vocabulary)

    def encode_words(rank_buckets: Column) -> Column:
        def get_rank(left: Column, right: Column) -> Column:
            bucket = (
                F.shiftleft(left, _BUCKET_SHIFT)
                .bitwiseXOR(right)
                .bitwiseAND(bucket_mask)
            )
            return F.coalesce(rank_buckets[bucket][left], F.lit(_NO_MERGE))

        def merge_word(ids: Column) -> Column:
            short_word_case = F.when(
                F.size(ids) <= _SHORT_WORD_BYTES, _merge_short_word(ids, get_rank)
            )
            return F.array_remove(
                short_word_case.otherwise(_merge_long_word(ids, get_rank, boundary_id)),
                boundary_id,
            ).cast("array<int>")

        def to_padded_ids(word: Column) -> Column:
            ids = F.transform(word, lambda byte: byte_ids[byte.bitwiseAND(255)])
            return F.array_append(F.array_prepend(ids, boundary_id), boundary_id)

        return F.transform(words, lambda word: bind(to_padded_ids(word), merge_word))

    return bind(
        F.from_json(buckets_json, "array<map<string, bigint>>").cast(
            "array<map<bigint, bigint>>"
        ),
        encode_words,
    )


def _bucket_mask(vocabulary: Vocabulary) -> int:
    return 2 ** len(vocabulary.pieces).bit_length() - 1


def _unpack_token_id(entry: Column) -> Column:
    return entry.bitwiseAND(2**_PLACE_SHIFT - 1)


def _advance_unless_done(state: Column, next_state: Column) -> Column:
    return F.when(state[0] < _NO_MERGE, state).otherwise(next_state)


def _run_merge_steps(
    steps: Column, initial_state: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return the state after one merge step per element of `steps`. `merge` takes the state and its minimum entry."""

    def run_step(state: Column, _: Column) -> Column:
        def merge_or_unpack(min_entry: Column) -> Column:
            return F.when(min_entry < _NO_MERGE, merge(state, min_entry)).otherwise(
                F.transform(state, _unpack_token_id)
            )

        return _advance_unless_done(state, bind(F.array_min(state), merge_or_unpack))

    return F.aggregate(steps, initial_state, run_step)


def _merge_short_word(ids: Column, get_rank: _RankFunction) -> Column:
    """Merge one pair per step. Position bits make entries unique, so they can be removed by value, which is fastest."""

    def pack_entry(token_id: Column, index: Column) -> Column:
        return (
            get_rank(token_id, F.get(ids, index + 1))
            .bitwiseOR(F.shiftleft(index, _PLACE_SHIFT))
            .bitwiseOR(token_id)
        )

    def merge_first(state: Column, min_entry: Column) -> Column:
        merged_id = F.shiftright(min_entry, _RANK_SHIFT)
        position_bits = min_entry.bitwiseAND(2**_RANK_SHIFT - 2**_PLACE_SHIFT)

        def splice(index: Column) -> Column:
            prev_entry = state[index - 1]
            right_entry = state[index + 1]
            next_entry = state[index + 2]
            remaining = reduce(
                F.array_remove, (prev_entry, min_entry, right_entry), state
            )
            with_merged = F.array_insert(
                remaining,
                index,
                get_rank(merged_id, _unpack_token_id(next_entry))
                .bitwiseOR(position_bits)
                .bitwiseOR(merged_id),
            )
            updated_prev = get_rank(_unpack_token_id(prev_entry), merged_id).bitwiseOR(
                prev_entry.bitwiseAND(2**_RANK_SHIFT - 1)
            )
            return F.array_insert(with_merged, index, updated_prev)

        return bind(F.array_position(state, min_entry).cast("int") - 1, splice)

    return _run_merge_steps(ids, F.transform(ids, pack_entry), merge_first)


def _merge_long_word(
    ids: Column, get_rank: _RankFunction, vocab_size: Column
) -> Column:
    """Merge every occurrence of the lowest-ranked pair in each step, so at most `vocab_size` steps are needed.

    Each token is marked as merged with the next (m), kept (k) or absorbed by the previous (a). Regex replacement
    runs left to right without overlap, which is also how overlapping pairs must be resolved. Spark copies the
    state even in a no-op step, so steps are grouped into rounds that can be skipped entirely.
    """

    def pack_entries(token_ids: Column) -> Column:
        return F.transform(
            token_ids,
            lambda token_id, i: get_rank(token_id, F.get(token_ids, i + 1)).bitwiseOR(
                token_id
            ),
        )

    def merge_all(state: Column, min_entry: Column) -> Column:
        def apply_marker(entry: Column, marker: Column) -> Column:
            return F.when(marker == "k", _unpack_token_id(entry)).when(
                marker == "m", F.shiftright(min_entry, _RANK_SHIFT)
            )

        match_mask = F.array_join(
            F.transform(
                state, lambda entry: F.when(entry == min_entry, "m").otherwise("k")
            ),
            "",
        )
        markers = F.split(F.regexp_replace(match_mask, "m.", "ma"), "")
        return bind(
            F.array_compact(F.zip_with(state, markers, apply_marker)), pack_entries
        )

    steps = F.sequence(F.lit(0), F.ceil(F.sqrt(F.least(F.size(ids), vocab_size))))
    return F.aggregate(
        steps,
        pack_entries(ids),
        lambda state, _: _advance_unless_done(
            state, _run_merge_steps(steps, state, merge_all)
        ),
    )
