"""A wavelet matrix: an integer sequence stored as bit planes that support access, count and occurrence queries.

Each value is encoded as its index in the sorted *alphabet* of distinct values. The first plane holds each code's most
significant bit. The codes are then stably partitioned by that bit, zeros first, and the next plane holds their
next bit. `rank` maps a position down through the planes, and `select` maps it back up. See "The Wavelet
Matrix", Information Systems 47 (2015).

The binary format is little-endian: a header (magic bytes `WVM1`, 32-bit alphabet size, 64-bit length), the alphabet
as 32-bit values, and for each plane its bits, in blocks of 512, and the 32-bit count of ones before each block.
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_HEADER, _MAGIC = "<4sIQ", b"WVM1"
_HEADER_BYTES = struct.calcsize(_HEADER)
_WORD_BITS, _BLOCK_WORDS = 64, 8
_BLOCK_BITS = _WORD_BITS * _BLOCK_WORDS


def _bit_depth(alphabet_size: int) -> int:
    return max(alphabet_size - 1, 0).bit_length()


def _low_bit_masks(widths: np.ndarray) -> np.ndarray:
    """Return masks with the lowest `widths` bits set. Widths are clipped to the word size."""
    return np.where(
        widths < _WORD_BITS,
        (1 << np.clip(widths, 0, _WORD_BITS - 1).astype(np.uint64)) - 1,
        ~np.uint64(0),
    )


@dataclass(frozen=True, eq=False)
class BitPlane:
    """A bit vector with a rank directory, which adds 1/16 space overhead."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def from_bits(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        padded = np.pad(
            packed, (0, (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8 - len(packed))
        )
        blocks = padded.view("<u8").reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    def bits(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        masked = self.blocks[block] & _low_bit_masks(
            offset[:, None] - _WORD_BITS * np.arange(_BLOCK_WORDS)
        )
        return self.ones_before[block] + np.bitwise_count(masked).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        ones = self.ones_before.astype(np.int64)
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        remaining = ranks - block_ranks[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        skipped = np.cumsum(popcounts, axis=1) <= remaining[:, None]
        word_index = skipped.sum(axis=1)
        remaining = remaining - (popcounts * skipped).sum(axis=1)
        target_words = words[np.arange(len(word_index)), word_index]
        offset = np.zeros_like(word_index)
        for step in (32, 16, 8, 4, 2, 1):
            offset += step * (
                np.bitwise_count(target_words & _low_bit_masks(offset + step))
                <= remaining
            )
        return block * _BLOCK_BITS + word_index * _WORD_BITS + offset


class WaveletMatrix:
    """A sequence of fewer than 2**32 unsigned values of up to 32 bits. Queries read only a few blocks per plane."""

    def __init__(self, length: int, alphabet: np.ndarray, planes: list[BitPlane]):
        self.length = length
        self.alphabet = alphabet
        zeros = [length - plane.rank(np.array([length])).item() for plane in planes]
        self._levels = list(zip(reversed(range(len(planes))), planes, zeros))

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        dict_encoded = pa.array(values, pa.uint32()).dictionary_encode()
        alphabet, inverse = np.unique(
            dict_encoded.dictionary.to_numpy(), return_inverse=True
        )
        codes = inverse.astype(np.min_scalar_type(len(alphabet))).take(
            dict_encoded.indices.to_numpy()
        )
        planes = []
        for shift in reversed(range(_bit_depth(len(alphabet)))):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.from_bits(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(values), alphabet.astype("<u4"), planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        magic, alphabet_size, length = struct.unpack_from(_HEADER, data)
        num_blocks = length // _BLOCK_BITS + 1
        planes_offset = _HEADER_BYTES + 4 * alphabet_size
        plane_dtype = np.dtype(
            [
                ("blocks", "<u8", (num_blocks, _BLOCK_WORDS)),
                ("ones_before", "<u4", (num_blocks,)),
            ]
        )
        if (
            magic != _MAGIC
            or len(data)
            != planes_offset + _bit_depth(alphabet_size) * plane_dtype.itemsize
        ):
            raise ValueError("These bytes are not a whole wavelet matrix.")
        alphabet = np.frombuffer(data, "<u4", alphabet_size, _HEADER_BYTES)
        planes = np.frombuffer(
            data, plane_dtype, _bit_depth(alphabet_size), planes_offset
        )
        return cls(
            length,
            alphabet,
            list(map(BitPlane, planes["blocks"], planes["ones_before"])),
        )

    def to_bytes(self) -> bytes:
        arrays = [
            self.alphabet,
            *(
                arr
                for _, plane, _ in self._levels
                for arr in (plane.blocks, plane.ones_before)
            ),
        ]
        return struct.pack(_HEADER, _MAGIC, len(self.alphabet), self.length) + b"".join(
            map(np.ndarray.tobytes, arrays)
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for shift, plane, zeros in self._levels:
            ones = plane.rank(positions)
            bits = plane.rank(positions + 1) - ones
            codes |= bits << shift
            positions = np.where(bits, zeros + ones, positions - ones)
        return self.alphabet[codes]

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `value` from position `start` (inclusive) to `end` (exclusive)."""
        return len(self._descend(value, start, self.length if end is None else end)[1])

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of `value` in ascending order."""
        code, leaf_range = self._descend(value, 0, self.length)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for shift, plane, zeros in reversed(self._levels):
            bit = code >> shift & 1
            positions = plane.select(bit, positions - bit * zeros)
        return positions

    def values(self) -> np.ndarray:
        """Decode the whole sequence. Inverting each plane's permutation is much faster than `access` per position."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane, zeros in reversed(self._levels):
            bits = plane.bits(self.length)
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[:zeros]
            parent_codes[np.flatnonzero(bits)] = codes[zeros:] | 1 << shift
            codes = parent_codes
        return self.alphabet.take(codes)

    def _descend(self, value: int, start: int, end: int) -> tuple[int, range]:
        """Return the code of `value` and the contiguous leaf-level range of its occurrences in `[start, end)`."""
        code = int(np.searchsorted(self.alphabet, value))
        if code == len(self.alphabet) or self.alphabet[code] != value:
            return 0, range(0)
        bounds = np.array([start, end])
        for shift, plane, zeros in self._levels:
            ones = plane.rank(bounds)
            bounds = zeros + ones if code >> shift & 1 else bounds - ones
        return code, range(*bounds)
