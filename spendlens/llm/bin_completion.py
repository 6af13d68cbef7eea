"""Bin completion (Korf, 2002) for the items in one packing shard.

Items of equal length are interchangeable, so the search works on a count per length, and a bin is
a tuple of lengths. Sets of lengths are represented as integer bitmasks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

Bin = tuple[int, ...]

# Number of candidate completions to buffer and sort before trying the fullest one.
_PATIENCE = 48


def best_fit_decreasing(counts: Counter, capacity: int) -> list[Bin]:
    """Pack items longest first, placing each in the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for length in sorted(counts.elements(), reverse=True):
        if feasible_mask := residual_mask >> length:
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_mask |= 1 << (residual - length)
    return [tuple(lengths) for lengths in bins]


def lower_bound(counts: Counter, capacity: int) -> int:
    """Return a lower bound on the bin count, accounting for unfillable space in bins with long items."""
    waste = carryover = 0
    for residual in range((capacity + 1) // 2):
        carryover += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carryover, 0)
        carryover = max(carryover, 0)
    return -(-(_total_length(counts) + waste) // capacity)


def complete_bins(counts: Counter, capacity: int, max_candidates: int) -> list[Bin]:
    """Return the best packing found within ``max_candidates``. It is optimal if the search ends sooner.

    Each search level completes the bin of the longest remaining item. A branch is pruned when its
    waste rules out a packing with fewer bins than the incumbent. Best-fit decreasing provides the
    initial incumbent and completes the deepest branch if the search budget runs out.
    """
    incumbent = best_fit_decreasing(counts, capacity)
    min_bins = lower_bound(counts, capacity)
    search = _SearchState(counts, capacity, max_candidates)
    search.aim_below(len(incumbent))
    stack, deepest = [search.completions()], []
    while stack and len(incumbent) > min_bins:
        completion = next(stack[-1], None)
        if completion is None:
            if len(search.bins) > len(deepest):
                deepest = list(search.bins)
            stack.pop()
            if stack:
                search.reopen()
            continue
        search.close(completion)
        if search.lengths:
            stack.append(search.completions())
        else:
            incumbent = list(search.bins)
            search.aim_below(len(incumbent))
            search.reopen()
    remaining = counts - Counter(length for lengths in deepest for length in lengths)
    return (
        min(incumbent, deepest + best_fit_decreasing(remaining, capacity), key=len)
        if deepest
        else incumbent
    )


def _total_length(counts: Counter) -> int:
    return sum(length * count for length, count in counts.items())


class _SearchState:
    """Branch-and-bound state: the closed bins of the current branch and the remaining items."""

    def __init__(self, counts: Counter, capacity: int, max_candidates: int):
        self.capacity = capacity
        self.fillings_left = max_candidates
        self.volume = _total_length(counts)
        self.counts = [counts[length] for length in range(capacity + 1)]
        self.lengths = sum(1 << length for length in +counts)
        self.bins: list[Bin] = []
        self.waste = self.max_waste = 0

    def aim_below(self, bin_count: int) -> None:
        self.max_waste = (bin_count - 1) * self.capacity - self.volume

    def close(self, completion: Bin) -> None:
        self.bins.append(completion)
        self.waste += self.capacity - sum(completion)
        for length in completion:
            self.counts[length] -= 1
            if not self.counts[length]:
                self.lengths ^= 1 << length

    def reopen(self) -> None:
        completion = self.bins.pop()
        self.waste -= self.capacity - sum(completion)
        for length in completion:
            self.counts[length] += 1
            self.lengths |= 1 << length

    def completions(self) -> Iterator[Bin]:
        """Yield undominated bins that contain the longest remaining item and satisfy the waste bound."""
        for residual, candidate in self._fullest_first():
            if self.waste > self.max_waste or self.fillings_left < 0:
                return
            if self.waste + residual <= self.max_waste and not self._is_dominated(
                candidate, residual
            ):
                yield candidate

    def _fullest_first(self) -> Iterator[tuple[int, Bin]]:
        """Yield exact fits immediately, and other candidates in batches sorted by residual capacity."""
        buffer = []
        for residual, candidate in self._fillings():
            self.fillings_left -= 1
            if not residual:
                yield residual, candidate
                continue
            buffer.append((residual, candidate))
            if len(buffer) == _PATIENCE:
                yield from sorted(buffer, key=lambda entry: entry[0])
                buffer = []
        yield from sorted(buffer, key=lambda entry: entry[0])

    def _fillings(self) -> Iterator[tuple[int, Bin]]:
        """Yield each descending item sequence that starts with the longest and fits no shorter item."""
        longest = self.lengths.bit_length() - 1
        stack = [((), self.capacity, longest)]
        while stack:
            items, residual, length = stack.pop()
            if items and (shorter_length := self._longest_up_to(length - 1)):
                stack.append((items, residual, shorter_length))
            items = (*items, length)
            residual = residual - length
            limit = length if self.counts[length] > items.count(length) else length - 1
            if next_length := self._longest_up_to(min(limit, residual)):
                stack.append((items, residual, next_length))
            else:
                yield residual, items

    def _longest_up_to(self, limit: int) -> int:
        return max((self.lengths & ((2 << limit) - 1)).bit_length() - 1, 0)

    def _is_dominated(self, candidate: Bin, residual: int) -> bool:
        """Check whether one excluded item could replace a subset of the added items with no extra waste."""
        excluded_mask = self.lengths
        for length, used_count in Counter(candidate).items():
            if self.counts[length] == used_count:
                excluded_mask ^= 1 << length
        single_item_sums = multi_item_sums = 0
        for length in candidate[1:]:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        larger_mask = (1 | single_item_sums | multi_item_sums) << 1 if residual else 0
        width = 1
        while width < residual:
            step = min(width, residual - width)
            larger_mask = larger_mask | larger_mask << step
            width = width + step
        return bool(excluded_mask & (multi_item_sums | larger_mask))
