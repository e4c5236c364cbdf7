"""Sliding-window SimHash fingerprints and an index for exact Hamming radius search."""

from collections.abc import Iterator

import numpy as np

BLOCKS, BLOCK_BITS = 4, 16
# A fingerprint's four lookup results occupy consecutive bytes; bit b of byte b flags block b.
_BLOCK_BIT_MASK = np.array([1 << block for block in range(BLOCKS)], np.uint8).view(
    np.uint32
)[0]


def window_fingerprints(
    hashes: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size up to ``max_size`` with the bitwise majority of every such window.

    Each window's 64 vote counters are stored as bit planes, biased so that the top plane holds the
    majority. Extending all windows by one hash then takes a single ripple-carry pass of word-wide
    operations. Each yielded array is overwritten on the next iteration.
    """
    planes = [
        np.full(len(hashes), ~np.uint64(0)) for _ in range((max_size // 2).bit_length())
    ]
    majority = np.zeros(len(hashes), np.uint64)
    for size in range(1, min(max_size, len(hashes)) + 1):
        incoming = hashes[size - 1 :]
        planes, majority = [plane[: len(incoming)] for plane in planes], majority[
            : len(incoming)
        ]
        if size % 2:
            carry = incoming
            for plane in planes:
                carry, flip_mask = plane & carry, carry
                plane ^= flip_mask
        else:
            # The majority threshold rises by one at even sizes, so a 1 bit leaves the counter
            # unchanged and a 0 bit decrements it.
            carry = ~incoming
            for plane in planes:
                plane ^= carry
                carry &= plane
        majority ^= carry
        yield size, majority


class HammingIndex:
    """Multi-index hashing over four 16-bit blocks.

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one block.
    Each fingerprint is indexed under every value within that distance of each of its blocks, so
    four exact lookups give no false negatives. See Norouzi, Punjani and Fleet, "Fast Search in
    Hamming Space with Multi-Index Hashing".
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        neighbours = fingerprints.view(np.uint16).reshape(-1, BLOCKS, 1) ^ flip_masks
        self._occupied = np.zeros(len(values), np.uint8)
        for block in range(BLOCKS):
            self._occupied[neighbours[:, block]] |= 1 << block
        keys = (
            neighbours.astype(np.int32) * BLOCKS
            + np.arange(BLOCKS, dtype=np.int32)[:, None]
        ).ravel()
        order = np.argsort(keys)
        self._owners = (order // (BLOCKS * len(flip_masks))).astype(np.int32)
        keys = keys[order]
        self._has_next = np.append(keys[1:] == keys[:-1], False)
        bucket_starts = np.flatnonzero(np.append(True, ~self._has_next[:-1]))
        self._first = np.zeros(BLOCKS << BLOCK_BITS, np.min_scalar_type(len(keys)))
        self._first[keys[bucket_starts]] = bucket_starts
        self._prints, self._radius = fingerprints, radius

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (query index, fingerprint index) pairs within the radius, each up to four times."""
        blocks = queries.view(np.uint16)
        flags = (
            self._occupied.take(blocks, mode="wrap").view(np.uint32) & _BLOCK_BIT_MASK
        )
        hits = np.flatnonzero(flags.view(np.uint8) != 0)
        entries = self._first.take(
            blocks.take(hits).astype(np.intp) * BLOCKS + (hits & BLOCKS - 1)
        )
        query_ids = hits // BLOCKS
        while len(entries):
            candidate_ids = self._owners.take(entries)
            distances = np.bitwise_count(
                queries.take(query_ids) ^ self._prints.take(candidate_ids)
            )
            for i in np.flatnonzero(distances <= self._radius):
                yield int(query_ids[i]), int(candidate_ids[i])
            active = np.flatnonzero(self._has_next.take(entries))
            query_ids = query_ids[active]
            entries = entries[active] + 1
