"""Task-local operations on shingle sets: segment signatures and exact small-block comparison."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyport.llm.words import lengths_to_offsets, mix64, split_words


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over shingles of ``words`` words. Texts match at or above ``threshold``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size has a single shingle of all its words, and a text without words has no shingles.
    """

    words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_size: int, threshold: float) -> "Similarity":
        """Create an instance, converting a threshold like 0.85 to a fraction so that ties match."""
        if shingle_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and a threshold lies above 0 and up to 1"
            )
        return cls(shingle_size, Fraction(threshold).limit_denominator(10_000))

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingle set used for final verification."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes, concatenated, and the set sizes."""
        tokenized = split_words(pc.ascii_lower(texts))
        vocabulary = tokenized.vocabulary.cast(pa.large_binary()).to_pylist()
        word_hashes = np.array(list(map(xxh3_64_intdigest, vocabulary)), np.uint64)[
            tokenized.codes
        ]
        # Padding stops shingles from spanning texts and fills out a short text's single shingle.
        padding = self.words - 1
        padded = np.insert(word_hashes, np.repeat(tokenized.bounds[1:], padding), 0)
        hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for offset in range(self.words):
            hashes = mix64(hashes + padded[offset : offset + len(hashes)])
        sets = []
        for row, (start, end) in enumerate(pairwise(tokenized.bounds.tolist())):
            num_shingles = max(end - start - padding, min(end - start, 1))
            row_hashes = np.sort(hashes[start + row * padding :][:num_shingles])
            sets.append(
                np.concatenate(
                    [row_hashes[:1], row_hashes[1:][row_hashes[1:] != row_hashes[:-1]]]
                )
            )
        return np.concatenate([hashes[:0], *sets]), np.array(
            list(map(len, sets)), np.int64
        )

    def band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets are at most one band apart."""
        growth = max(Fraction(5, 4), 1 / self.threshold**2)
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * growth))
        return np.array(upper_bounds)

    def max_difference(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets, given their total size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sum * (denominator - numerator) // (denominator + numerator)

    def signatures(self, texts: pa.Array, deletions: bool) -> dict[str, np.ndarray]:
        """Build the index entries for a batch of texts, as a dict of columns.

        A pair is looked up in the band of its larger set, so each set is indexed in its own band
        and, if it could have a match there, in the next. Each band hash-partitions shingles into a
        fixed number of segments, greater than the maximum symmetric difference of its pairs. A
        segment's signature is a sum of its shingle hashes, so the signature of a one-deletion
        neighbour takes a single subtraction.

        Each entry has its text's ``row``; the set's ``size``, ``band``, number of ``segments`` and
        maximum ``difference`` from a match in that band; and its own ``segment``, ``signature`` and
        ``whole`` flag, which is true for a full segment and false for a deletion neighbour.
        """
        hashes, sizes = self.hashed_sets(texts)
        upper_bounds = self.band_tops()
        base_bands = np.searchsorted(upper_bounds, sizes)
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        needs_next_band = max_match_sizes > upper_bounds[base_bands]
        rows = np.concatenate([np.flatnonzero(sizes), np.flatnonzero(needs_next_band)])
        bands = base_bands[rows] + (np.arange(len(rows)) >= np.count_nonzero(sizes))
        hashes = np.concatenate([hashes, hashes[np.repeat(needs_next_band, sizes)]])
        sizes = sizes[rows]
        match_sizes = np.minimum(max_match_sizes[rows], upper_bounds[bands])

        # Add a few extra segments so that every set can skip some when probing.
        max_differences = self.max_difference(2 * upper_bounds[bands])
        segment_counts = max_differences + 1 + (max_differences + 15) // 16
        set_offsets = lengths_to_offsets(segment_counts)
        hash_ranges = np.repeat(segment_counts, sizes).astype(np.uint64)
        local_segments = (
            (hashes >> np.uint64(32)) * hash_ranges >> np.uint64(32)
        ).astype(np.int64)
        global_segments = np.repeat(set_offsets[:-1], sizes) + local_segments

        set_ids = np.repeat(np.arange(len(rows)), segment_counts)
        segments = np.arange(set_offsets[-1]) - set_offsets[set_ids]
        signatures = mix64((bands[set_ids] << 32 | segments).astype(np.uint64))
        np.add.at(signatures, global_segments, hashes)
        if deletions:
            set_ids = np.concatenate([set_ids, set_ids[global_segments]])
            segments = np.concatenate([segments, local_segments])
            signatures = np.concatenate(
                [signatures, signatures[global_segments] - hashes]
            )
        return {
            "row": rows[set_ids],
            "size": sizes.astype(np.int32)[set_ids],
            "band": bands.astype(np.int32)[set_ids],
            "segments": segment_counts.astype(np.int32)[set_ids],
            "difference": self.max_difference(sizes + match_sizes).astype(np.int32)[
                set_ids
            ],
            "segment": segments.astype(np.int32),
            "signature": signatures.view(np.int64),
            "whole": np.arange(len(set_ids)) < set_offsets[-1],
        }

    def classes(
        self, texts: Sequence[str], probing: Sequence[bool], probed: Sequence[bool]
    ) -> list[list[int]]:
        """Return the connected components formed by linking probing texts to similar probed texts.

        Comparison is exact and uses words rather than hashes. It stops at the first match in each
        component, so a group of near-duplicates costs about one comparison per text.
        """
        jaccard = self._comparison(texts)

        def has_edge(a: int, b: int) -> bool:
            return (probing[a] and probed[b] or probing[b] and probed[a]) and jaccard(
                a, b
            ) > 0

        components: list[list[int]] = []
        for i in range(len(texts)):
            matched, unmatched = [], []
            for members in components:
                (matched if any(has_edge(i, j) for j in members) else unmatched).append(
                    members
                )
            merged, *others = *matched, [i]
            for members in others:
                merged += members
            components = [merged, *unmatched]
        return components

    def pairs(self, texts: Sequence[str], probing: Sequence[bool]) -> Iterator[tuple]:
        """Yield (lower index, higher index, similarity) for similar probing/non-probing pairs."""
        jaccard = self._comparison(texts)
        is_probing = np.array(probing)
        for a, b in product(
            *(np.flatnonzero(side).tolist() for side in (is_probing, ~is_probing))
        ):
            if score := jaccard(a, b):
                yield min(a, b), max(a, b), score

    def _comparison(self, texts: Sequence[str]) -> Callable[[int, int], float]:
        """Build a Jaccard similarity function over text indices that returns 0 below the threshold.

        Each set is encoded as an integer bitset, with one bit per shingle shared by multiple texts.
        """

        def jaccard(a: int, b: int) -> float:
            intersection = (bitsets[a] & bitsets[b]).bit_count()
            union = len(sets[a]) + len(sets[b]) - intersection
            return (
                intersection / union
                if denominator * intersection >= numerator * union
                else 0
            )

        numerator, denominator = self.threshold.as_integer_ratio()
        shingle_ids: dict[tuple[bytes, ...], int] = {}
        sets = [
            np.array(
                [
                    shingle_ids.setdefault(s, len(shingle_ids))
                    for s in self.shingles(text)
                ],
                np.int64,
            )
            for text in texts
        ]
        is_shared = np.bincount(np.concatenate(sets)) > 1
        bit_positions = np.cumsum(is_shared) - 1
        num_bits = np.count_nonzero(is_shared)
        bitsets = []
        for members in sets:
            bits = np.zeros(num_bits, bool)
            bits[bit_positions[members[is_shared[members]]]] = True
            bitsets.append(int.from_bytes(np.packbits(bits).tobytes()))
        return jaccard
