"""Bin completion (Korf, AAAI 2002): branch and bound over whole bins to pack the items assigned to one task."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import compress, islice

import numpy as np

Bin = tuple[int, ...]

BEST_FIT_COMPLETIONS = 12


class BinCompletion:
    """Bin-packing solver for item lengths from 1 to ``capacity``.

    Each search level opens a bin with the largest remaining item and branches over its undominated completions,
    least waste first. A branch is pruned when its accumulated waste, plus a lower bound on the remaining waste,
    cannot beat the incumbent. The incumbent starts as the best-fit decreasing solution, and partial packings are
    periodically completed with best fit to improve it. The search stops after evaluating ``steps`` completions and
    returns the incumbent, so every item is packed even if the limit is reached.
    """

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.total = int(np.sum(lengths))
        self.left = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
        self.proven_optimal = False

    def solve(self) -> list[Bin]:
        """Return the best packing found, with each bin as a tuple of item lengths."""
        best = self.best_fit()
        stride = len(best) // BEST_FIT_COMPLETIONS + 1
        path: list[Bin] = []
        branches: list[int] = []
        waste, branch, next_best_fit_depth = 0, 0, stride
        while self.steps > 0:
            slack = (len(best) - 1) * self.capacity - self.total - waste
            next_bin = (
                next(islice(self._bins(slack), branch, None), None)
                if self._forced_waste() <= slack
                else None
            )
            if next_bin:
                path.append(next_bin)
                branches.append(branch)
                self._change_stock(next_bin, -1)
                waste = waste + self.capacity - sum(next_bin)
                branch = 0
                if len(path) == next_best_fit_depth or not self.left.any():
                    best = min(best, path + self.best_fit(), key=len)
                    next_best_fit_depth += stride
            elif path:
                last_bin = path.pop()
                self._change_stock(last_bin, 1)
                waste = waste - self.capacity + sum(last_bin)
                branch = branches.pop() + 1
            else:
                self.proven_optimal = self.steps > 0
                break
        return best

    def best_fit(self) -> list[Bin]:
        """Pack the remaining items using best-fit decreasing."""
        bins_by_residual: list[list[Bin]] = [[] for _ in range(self.capacity + 1)]
        residual_mask = 1 << self.capacity
        for length in np.repeat(np.arange(self.capacity + 1), self.left)[::-1].tolist():
            feasible_mask = residual_mask >> length
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_residual[residual].pop() if residual < self.capacity else ()
            if residual < self.capacity and not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
            bins_by_residual[residual - length].append((*items, length))
            residual_mask |= 1 << (residual - length)
        return [items for bins in bins_by_residual for items in bins]

    def _change_stock(self, items: Bin, delta: int) -> None:
        for length in items:
            self.left[length] += delta

    def _forced_waste(self) -> int:
        """Return the Martello-Toth lower bound on waste: capacity in large items' bins that small items can't fill."""
        residuals = np.arange((self.capacity + 1) // 2)
        return int(
            np.cumsum(
                residuals
                * (self.left[::-1][: len(residuals)] - self.left[: len(residuals)])
            ).max()
        )

    def _bins(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item and waste at most ``max_waste``, fullest first."""
        largest = int(np.flatnonzero(self.left)[-1])
        residual = self.capacity - largest
        self.steps -= 1
        if self.left[residual] > (residual == largest):
            yield largest, residual
            return
        counts = self.left[: residual + 1].tolist()
        if largest <= residual:
            counts[largest] -= 1
        lengths = list(compress(range(residual + 1), counts))
        sums = _subset_sums(lengths, counts, residual)
        for waste in range(min(max_waste, residual) + 1):
            for completion in _enumerate_completions(
                lengths, counts, sums, len(lengths), residual - waste
            ):
                self.steps -= 1
                if not _is_dominated(completion, waste, counts):
                    yield largest, *completion
                if self.steps <= 0:
                    return


def _subset_sums(lengths: list[int], counts: list[int], max_sum: int) -> list[int]:
    """Return bitsets where bit ``s`` of entry ``i`` is set if items of the ``i`` shortest lengths can sum to ``s``."""
    sums, mask = [1], (2 << max_sum) - 1
    for length in lengths:
        reachable = sums[-1]
        if reachable >> length == mask >> length:
            break
        for _ in range(min(counts[length], max_sum // length)):
            reachable |= (reachable << length) & mask
        sums.append(reachable)
    return sums + [sums[-1]] * (len(lengths) + 1 - len(sums))


def _enumerate_completions(
    lengths: list[int], counts: list[int], sums: list[int], stop: int, target: int
) -> Iterator[Bin]:
    """Yield each combination of items with lengths in ``lengths[:stop]`` that sums to ``target``, longest first."""
    if target == 0:
        yield ()
        return
    for index in reversed(range(bisect_right(lengths, target, hi=stop))):
        if not sums[index + 1] >> target & 1:
            return
        length = lengths[index]
        for copies in range(min(counts[length], target // length), 0, -1):
            if sums[index] >> (target - copies * length) & 1:
                for rest in _enumerate_completions(
                    lengths, counts, sums, index, target - copies * length
                ):
                    yield (length,) * copies + rest


def _is_dominated(completion: Bin, waste: int, counts: list[int]) -> bool:
    """Check if an unused item could be added, or replace a shorter item or a group of no greater total length."""
    single_sums, multi_sums = {0}, set()
    for length in completion:
        multi_sums |= {length + total for total in single_sums | multi_sums if total}
        single_sums.add(length)
    dominating_ranges = [range(total + 1, total + waste + 1) for total in single_sums]
    dominating_ranges += [range(total, total + waste + 1) for total in multi_sums]
    return any(
        counts[length] > completion.count(length)
        for lengths in dominating_ranges
        for length in lengths
    )
