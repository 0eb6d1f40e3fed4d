"""Find split points that preserve a word's BPE tokens. The segments are shorter than words and repeat far more often.

Each merge removes a boundary between two bytes. Two bytes form a *guaranteed pair* if their merge ranks before every
merge that could cross an adjacent boundary, so any such merge has the whole pair at the inner end of one operand.
If no merge in the vocabulary matches that context, no token can span the boundary and it is safe to split there.
"""

import numpy as np

from blotter.llm.merges import Vocabulary

_NO_MERGE_RANK = np.iinfo(np.int32).max
_WORD_BATCH_SIZE = 2**13
# Contexts are hashed to a table index of this many bits. A collision can only cause a missed split point.
_SLOT_BITS, _MIXER = 21, np.uint32(0x9E3779B1)
# A context is the two bytes on each side of a boundary. These mask the outer bytes, known only for guaranteed pairs.
_CONTEXT_MASKS = np.array([0x00FFFF00, 0xFFFFFF00, 0x00FFFFFF, 0xFFFFFFFF], np.uint32)


class MergeBoundaries:
    """Lookup tables for the byte boundaries that a vocabulary's merges can cross."""

    def __init__(self, vocabulary: Vocabulary):
        operands = [
            (vocabulary.pieces[left], vocabulary.pieces[right])
            for left, right in vocabulary.merges.values()
        ]
        padded = b"".join(
            left[-2:].rjust(2, b"\0") + right[:2].ljust(2, b"\0")
            for left, right in operands
        )
        contexts = np.frombuffer(padded, ">u4")
        ranks = np.fromiter(vocabulary.merges, np.int32)
        pairs = contexts >> 8 & 0xFFFF
        is_byte_pair = np.array(
            [len(left + right) == 2 for left, right in operands], bool
        )

        self._own_rank, self._least_rank = np.full((2, 2**16), _NO_MERGE_RANK, np.int32)
        self._own_rank[pairs[is_byte_pair]] = ranks[is_byte_pair]
        np.minimum.at(self._least_rank, pairs, ranks)
        mergeable = np.zeros(2**_SLOT_BITS, bool)
        mergeable[_slots(contexts[:, None] & _CONTEXT_MASKS)] = True
        self._closable_bits = np.packbits(mergeable)

    def never_closed(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return offsets in `data` that no token spans. `data` holds word bytes delimited by `word_offsets`."""
        mergeable = np.unpackbits(self._closable_bits).view(bool)
        is_split_point = np.zeros(len(data), bool)
        for start in range(0, len(word_offsets) - 1, _WORD_BATCH_SIZE):
            batch_offsets = word_offsets[start : start + _WORD_BATCH_SIZE + 1]
            contexts = self._known_edges(
                data[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
            )
            is_split_point[batch_offsets[0] + 1 : batch_offsets[-1]] = ~mergeable.take(
                _slots(contexts)
            )
        return np.flatnonzero(is_split_point)

    def _known_edges(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the context that a merge must match to cross each boundary between adjacent bytes."""
        padded = np.pad(data, 1).astype(np.uint32)
        pairs = padded[:-1] << 8 | padded[1:]
        pair_ranks = self._own_rank.take(pairs)
        min_ranks = self._least_rank.take(pairs)
        pair_ranks[word_offsets] = min_ranks[word_offsets] = _NO_MERGE_RANK
        guaranteed_pairs = pairs * np.pad(
            pair_ranks[1:-1] < np.minimum(min_ranks[:-2], min_ranks[2:]), 1
        )
        return guaranteed_pairs[:-2] << 16 | pairs[1:-1] << 8 | guaranteed_pairs[2:]


def _slots(contexts: np.ndarray) -> np.ndarray:
    return contexts * _MIXER >> 32 - _SLOT_BITS
