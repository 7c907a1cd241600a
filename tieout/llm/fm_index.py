"""An FM-index over the integer symbols of one shard, with vectorized batch search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Claude, Navarro and Ordonez,
"The Wavelet Matrix" (2015).
"""

import numpy as np

# Store every Nth text position. The rest are recovered by LF-mapping back to a sampled position.
SUFFIX_SAMPLE_INTERVAL = 16

_PHRASE_BATCH_SIZE = 2**15


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(text)
    bits_per_symbol = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= text[offset:]

    sorted_suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        sorted_suffixes[rows] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return sorted_suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = np.r_[
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        ]
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, as in a wavelet matrix.

    Branching on the least significant bit first puts the leaves in symbol order. A traversal therefore returns the
    count of smaller symbols plus the rank, which is the FM-index LF-mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its own occurrences before the given position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            goes_right = bits.at(positions) if symbols is None else symbols >> level & 1
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform and sampled suffix array of a text. The last symbol must be unique."""

    def __init__(self, text: np.ndarray) -> None:
        sorted_suffixes = suffix_array(text)
        is_sampled = sorted_suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[sorted_suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = sorted_suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching suffix array row and match count, using backward search.

        Each phrase is a slice of ``symbols``. Negative values represent symbols that do not occur in the text.
        """
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        for batch_start in range(0, len(starts), _PHRASE_BATCH_SIZE):
            active = np.arange(
                batch_start, min(batch_start + _PHRASE_BATCH_SIZE, len(starts))
            )
            for num_matched in range(lengths[active].max()):
                active = active[
                    (lengths[active] > num_matched)
                    & (bounds[0, active] < bounds[1, active])
                ]
                symbol = symbols[starts[active] + lengths[active] - 1 - num_matched]
                bounds[:, active[symbol < 0]] = 0
                active = active[symbol >= 0]
                symbol = symbol[symbol >= 0]
                bounds[:, active] = self._preceding.sorted_rank(
                    bounds[:, active], symbol
                )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
