"""Shingle sets of texts and their similarity sketches.

The sketch is filled in rounds.  In each of the first rounds every element throws a hash at a
random coordinate, and a coordinate keeps the smallest hash of the earliest round that reached it.
Coordinates that are still empty after as many rounds as there are coordinates get a round of
their own.  So every coordinate fills, two sets agree in each with a chance equal to their
similarity, and the share of equal coordinates concentrates around it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

SHINGLE = 5
#: Hashes of this many words are remembered in a Python process, then forgotten together.
REMEMBERED_WORDS = 300_000
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)
#: The low bits of a coordinate's value hold the hash, those above them the round.
HASH_BITS = np.uint64(48)


class WordHashes(dict):
    """The 64-bit hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of the numbers over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of five words, with A-Z lowered.

    Words are what stands between blanks, tabs and line ends.  Fewer words make one shingle of all
    of them, and no words make none.
    """
    words = text.lower().split()
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(len(words), SHINGLE)
    if not width:
        return found
    rows = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        rows = mixed((rows + STEP) ^ found[k : len(found) - width + 1 + k])
    return np.unique(rows)


def set_key(elements: np.ndarray) -> bytes:
    """A 128-bit digest that equal sets share."""
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest()


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """The sketch of a non-empty set of hashes, with ``size`` coordinates."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    filled = np.full(size, empty)
    low = (np.uint64(1) << HASH_BITS) - np.uint64(1)
    done = 0
    while done < size and (filled == empty).any():
        # Small sets take many rounds, so several are made at once; later ones change nothing
        # where an earlier one has been.
        rounds = np.arange(done, min(size, done + max(1, 2 * size // len(elements))), dtype=np.uint64)
        thrown = mixed(elements[None, :] + (rounds[:, None] + np.uint64(1)) * STEP)
        at = (thrown >> HASH_BITS) % np.uint64(size)
        np.minimum.at(filled, at.ravel(), ((thrown & low) | (rounds[:, None] << HASH_BITS)).ravel())
        done += len(rounds)
    left = np.flatnonzero(filled == empty)
    if len(left):
        rounds = (left + size).astype(np.uint64)
        thrown = mixed(elements[None, :] + (rounds[:, None] + np.uint64(1)) * STEP) & low
        filled[left] = thrown.min(axis=1) | (rounds << HASH_BITS)
    return mixed(filled)
