"""Subset-sum search that ``fills`` runs inside Spark tasks, on the lots of one instrument over a few minutes."""

from array import array
from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_FILLS = 4

# The pair-sum prefilter has about this many slots per sum, and is capped at 64 MiB.
_SLOTS_PER_SUM = 128
_MAX_PREFILTER_BITS = 26

# Long allocations are split into chunks of this size so that Spark can explode them into ids in parallel.
_CHUNK_SIZE = 10_000


class Allocation(NamedTuple):
    """A one-to-one assignment of ``length`` consecutive fills in one lot to consecutive orders in another."""

    fill_lot: int
    first_fill: int
    order_lot: int
    first_order: int
    length: int


@dataclass
class _Lot:
    """Interchangeable trades, numbered from ``first``. Those in the range ``[next, end)`` are unallocated."""

    micros: int
    quantity: int
    first: int
    next: int
    end: int


class FillInventory:
    """Tracks the available fill count for each positive quantity and finds combinations that sum to an order.

    A prefilter marks every sum of two quantities, modulo its size. It is maintained incrementally across orders: a new
    quantity adds only its own sums, and stale entries from an exhausted quantity only cost an extra check. With it,
    a three-fill search takes one vectorised pass over the quantities and a four-fill search takes one pass per
    quantity, in bounded memory.
    """

    def __init__(self) -> None:
        self.counts: Counter[int] = Counter()
        self._sorted = array("q")
        self._sieve = np.zeros(1, bool)
        self._sieved = np.empty(0, np.int64)
        self._unfillable: set[int] = set()

    def change(self, quantity: int, delta: int) -> None:
        """Add ``delta`` fills of ``quantity``, or remove fills if ``delta`` is negative."""
        previous_count = self.counts[quantity]
        if delta > 0 and previous_count < MAX_FILLS:
            self._unfillable.clear()
        if previous_count + delta:
            self.counts[quantity] += delta
            if not previous_count:
                insort(self._sorted, quantity)
        elif previous_count:
            del self.counts[quantity], self._sorted[bisect_left(self._sorted, quantity)]

    def parts_of(self, target: int) -> tuple[int, ...]:
        """Return two to four available quantities that sum to ``target``, or an empty tuple if there are none.

        Prefers the shortest combination, then the lexicographically smallest.
        """
        if target in self._unfillable:
            return ()
        values = np.array(self._sorted)
        if len(values) and target % np.gcd.reduce(values) == 0:
            for size in range(2, MAX_FILLS + 1):
                for combination in self._ways(target, size, values, 0):
                    if all(
                        combination.count(qty) <= self.counts[qty]
                        for qty in combination
                    ):
                        return combination
                self._mark_new_sums(values)
        self._unfillable.add(target)
        return ()

    def _ways(
        self, target: int, size: int, values: np.ndarray, min_value: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield sorted combinations of ``size`` values that sum to ``target``, in lexicographic order.

        Values may repeat and must be at least ``min_value``.
        """
        lower_bound = max(min_value, target - (size - 1) * int(values[-1]))
        candidates = values[
            values.searchsorted(lower_bound) : values.searchsorted(
                target // size, "right"
            )
        ]
        remainders = target - candidates
        if size == 2:
            has_complement = values[values.searchsorted(remainders)] == remainders
            yield from (
                (first, target - first)
                for first in map(int, candidates[has_complement])
            )
            return
        for first in map(
            int,
            (
                candidates[self._sieve[remainders & (len(self._sieve) - 1)]]
                if size == 3
                else candidates
            ),
        ):
            yield from (
                (first, *rest)
                for rest in self._ways(target - first, size - 1, values, first)
            )

    def _mark_new_sums(self, values: np.ndarray) -> None:
        """Add new pair sums to the prefilter, rebuilding it if it is too small or mostly stale."""
        slots = 1 << min(
            (_SLOTS_PER_SUM * len(values) ** 2 // 2).bit_length(), _MAX_PREFILTER_BITS
        )
        if slots > len(self._sieve) or len(self._sieved) > 2 * len(values):
            self._sieve, self._sieved = np.zeros(slots, bool), values[:0]
        new_values = np.setdiff1d(values, self._sieved, assume_unique=True)
        self._sieved = np.concatenate([self._sieved, new_values])
        for value in new_values:
            self._sieve[(value + self._sieved) & (len(self._sieve) - 1)] = True


class _FillWindow:
    """Sliding time window of unallocated fills around the current order, indexed by quantity, oldest first."""

    def __init__(self) -> None:
        self.stock = FillInventory()
        self._by_quantity: dict[int, deque[_Lot]] = {}
        self._by_time: deque[_Lot] = deque()

    def add(self, lot: _Lot) -> None:
        self.stock.change(lot.quantity, lot.end - lot.next)
        self._by_quantity.setdefault(lot.quantity, deque()).append(lot)
        self._by_time.append(lot)

    def expire(self, before: int) -> None:
        while self._by_time and self._by_time[0].micros < before:
            lot = self._by_time.popleft()
            self._use(lot, lot.end - lot.next)

    def take(self, quantity: int, order_lot: _Lot, count: int) -> Iterator[Allocation]:
        """Allocate one fill of ``quantity`` to each of the next ``count`` orders in ``order_lot``."""
        fill_lots = self._by_quantity[quantity]
        next_order = order_lot.next
        end = order_lot.next + count
        while next_order < end:
            fill_lot = fill_lots[0]
            if length := min(
                fill_lot.end - fill_lot.next, end - next_order, _CHUNK_SIZE
            ):
                yield Allocation(
                    fill_lot.first, fill_lot.next, order_lot.first, next_order, length
                )
                self._use(fill_lot, length)
                next_order += length
            else:
                fill_lots.popleft()

    def _use(self, lot: _Lot, count: int) -> None:
        lot.next += count
        self.stock.change(lot.quantity, -count)


def allocate_fills(lots: Iterator[tuple], reach: int) -> Iterator[Allocation]:
    """Allocate fills to orders chronologically. ``lots`` must list fills first, then orders, each sorted by time.

    An order's eligible fills can only decrease, so an order that cannot be filled never needs to be retried.
    """
    pending_fills: deque[_Lot] = deque()
    window = _FillWindow()
    for is_order, *fields in lots:
        lot = _Lot(*fields)
        if not is_order:
            pending_fills.append(lot)
            continue
        while pending_fills and pending_fills[0].micros <= lot.micros + reach:
            window.add(pending_fills.popleft())
        window.expire(before=lot.micros - reach)
        while lot.next < lot.end and (
            combination := window.stock.parts_of(lot.quantity)
        ):
            filled_count = min(
                lot.end - lot.next,
                *(
                    window.stock.counts[qty] // combination.count(qty)
                    for qty in combination
                ),
            )
            for qty in combination:
                yield from window.take(qty, lot, filled_count)
            lot.next += filled_count
