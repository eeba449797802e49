"""Length-limited canonical Huffman coding for arrays of ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A code must fit in a 32-bit window regardless of its bit offset within the first byte.
MAX_CODE_BITS = 24


@dataclass(frozen=True, eq=False)
class HuffmanCode:
    """A canonical prefix code. Codes are assigned in (length, id) order, so the lengths fully determine them.

    Attributes:
        lengths: the code length in bits for each id, or 0 if the id has no code.
    """

    lengths: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> "HuffmanCode":
        """Build the optimal code for these counts with lengths of at most ``max_bits``, using package-merge."""
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
            raise ValueError(
                f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} codes"
            )
        ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
        leaves = counts[ids_by_count]
        packages = counts[:0]
        leaf_flags = []
        for _ in range(max_bits):
            items = np.concatenate([leaves, packages])
            order = np.argsort(items, kind="stable")
            leaf_flags.append(order < len(leaves))
            packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

        lengths = np.zeros(len(counts), np.uint8)
        selected_count = max(2 * len(leaves) - 2, 1)
        for is_leaf in reversed(leaf_flags):
            selected_leaf_count = int(is_leaf[:selected_count].sum())
            lengths[ids_by_count[:selected_leaf_count]] += 1
            selected_count = 2 * (selected_count - selected_leaf_count)
        return cls(lengths)

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, MSB first. Return the bytes and the bit offset of each block of ``block_ids`` ids."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id that was never counted has no code")
        offsets = np.cumsum(lengths, dtype=np.uint64)
        bit_count = int(offsets[-1])
        offsets -= lengths
        # Pack each code into a 64-bit value spanning the 32-bit word it starts in and the next one.
        shifts = offsets.astype(np.uint8) & 31
        is_first_in_word = np.concatenate([[True], shifts[1:] < shifts[:-1]])
        word_pairs = np.bitwise_or.reduceat(
            self._left_aligned[ids] >> shifts, np.flatnonzero(is_first_in_word)
        )
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        return words.astype(">u4").tobytes()[: -(-bit_count // 8)], offsets[::block_ids]

    def decode(
        self, bits: bytes, checkpoints: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode one row of ``block_ids`` ids from each bit offset. Values past the last code are undefined.

        Blocks are independent, so decoding is vectorized across them, with one table lookup per id.
        """
        padded = bytes(bits) + bytes(4 + block_ids * MAX_CODE_BITS // 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        id_table, length_table = self._tables
        offsets = checkpoints.astype(np.int64)
        mask = (1 << self._longest) - 1
        ids = np.empty((block_ids, len(offsets)), np.uint32)
        for step_ids in ids:
            prefixes = (
                windows[offsets >> 3] >> (32 - self._longest - (offsets & 7)) & mask
            )
            step_ids[:] = id_table[prefixes]
            offsets += length_table[prefixes]
        return ids.T

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max())

    @cached_property
    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The coded ids in canonical order, and the number of maximum-length bit strings that each code prefixes."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        ids, spans = self._in_code_order
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = (np.cumsum(spans) - spans).astype(np.uint64) << (
            64 - self._longest
        )
        return codes

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables that map each maximum-length bit string to its id and code length."""
        ids = np.resize(np.repeat(*self._in_code_order), 1 << self._longest)
        return ids.astype(np.uint32), self.lengths[ids]
