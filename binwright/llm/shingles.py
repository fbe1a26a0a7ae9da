"""Word shingling, MinHash signatures and exact set intersection sizes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512
_CELLS_PER_BATCH = 2**22


def hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``shingle_size`` words, after lowercasing and splitting on whitespace.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )
    shingle_size = min(shingle_size, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def compute_minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the minimum shingle hash for each odd 32-bit multiplier, rehashed to 16 bits."""
    keys = shingles.astype(np.uint32)[:, None] | np.uint32(1)
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), _SHINGLES_PER_BATCH):
        np.minimum(
            min_hashes,
            (keys[start : start + _SHINGLES_PER_BATCH] * multipliers).min(axis=0),
            out=min_hashes,
        )
    return ((min_hashes * _ODD_MULTIPLIER) >> np.uint64(48)).astype("<u2")


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes between the ``left`` and ``right`` sets.

    Items that occur in multiple sets form the columns of an incidence matrix, which is multiplied in bounded batches.
    Other items are skipped, so the entry for a set paired with itself is not meaningful.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(items) for items in sets])
    items = np.concatenate(sets)
    order = np.argsort(items)
    items, set_ids = items[order], set_ids[order]
    is_first = np.append(True, items[1:] != items[:-1])[: len(items)]
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets[left]), len(sets[right])))
    batch_size = max(_CELLS_PER_BATCH // len(sets), 1)
    column_count = columns.max(initial=-1) + 1
    for start in range(0, column_count, batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros(
            (len(sets), min(batch_size, column_count - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes
