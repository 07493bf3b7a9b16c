"""Wu-Manber multi-pattern matching over sequences of integer word IDs.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The text is split into
chunks with one cursor each. All cursors advance together so numpy can vectorise the inner loop.
"""

import numpy as np

from tallyport.llm.words import mix64

_STRETCH = 256


def _hash_windows(symbols: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of the ``width`` symbols ending at each of ``ends`` (inclusive)."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + symbols[ends - offset])
    return (hashes >> np.uint64(32)).astype(np.int64)


class WuManberMatcher:
    """Searches a sequence of unsigned integers for each row of ``patterns``.

    All patterns have the same length, because the shortest pattern bounds the maximum shift.
    """

    def __init__(self, patterns: np.ndarray):
        num_patterns, self.length = patterns.shape
        self._block = min(self.length, 2 if self.length < 8 else 3)
        self._mask = (1 << min(24, (8 * num_patterns * self.length).bit_length())) - 1
        symbols = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.length - 1

        # Shift table: how far a window can advance until its last block lines up with a pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(self._mask + 1, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._blocks(symbols, ends - shift)] = shift

        keys = self._bucket_keys(symbols, ends)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._patterns = patterns

    def _blocks(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_windows(symbols, ends, self._block) & self._mask

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return keys that sort windows by the bucket of their last block, then by prefix hash."""
        prefix_hashes = _hash_windows(
            symbols, ends - self._block, self.length - self._block
        )
        return self._blocks(symbols, ends) << 32 | prefix_hashes

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the end indices of candidate windows, i.e. those with a shift of zero."""
        cursors = np.arange(self.length - 1, len(symbols), _STRETCH)
        limits = np.minimum(cursors + _STRETCH, len(symbols))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._blocks(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidate_ends)

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        ends = self._stops(symbols)
        keys = self._bucket_keys(symbols, ends)
        starts = ends - (self.length - 1)
        positions, limits = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        matches = [(starts[:0], starts[:0])]
        while (active := positions < limits).any():
            starts = starts[active]
            positions = positions[active]
            limits = limits[active]
            pattern_ids = self._order[positions]
            windows = np.lib.stride_tricks.sliding_window_view(symbols, self.length)[
                starts
            ]
            is_match = (windows == self._patterns[pattern_ids]).all(axis=1)
            matches.append((starts[is_match], pattern_ids[is_match]))
            positions = positions + 1
        return tuple(map(np.concatenate, zip(*matches)))
