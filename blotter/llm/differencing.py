"""The Karmarkar-Karp largest differencing method, for bin packing the items of one group."""

import heapq

import numpy as np

# Fill ratios at which a window is finalised, tried from highest to lowest.
FILL_THRESHOLDS = (0.998, 0.995, 0.99, 0.985, 0.98, 0.97, 0.96, 0.94, 0.92)


def partition_balanced(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Split items into ``num_windows`` windows of near-equal totals; return each item's window id.

    Each item starts as its own partial partition. The two partitions with the largest difference
    between their fullest and emptiest windows are merged, pairing the fullest window of one with
    the emptiest of the other, until one remains. A partition is a heap of its non-empty windows.
    """
    parents = np.arange(len(lengths))
    partitions = [
        (-size, item, size, [(size, item)])
        for item, size in enumerate(lengths.tolist())
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_total, target = heapq.heappop(partitions)
        _, _, other_max_total, source = heapq.heappop(partitions)
        if len(target) < len(source):
            target, source = source, target
        source.sort(reverse=True)
        num_empty = num_windows - len(target)
        merged = source[:num_empty]
        for size, item in source[num_empty:]:
            target_size, target_item = heapq.heappop(target)
            parents[item] = target_item
            merged.append((target_size + size, target_item))
        for window in merged:
            heapq.heappush(target, window)
        max_total = max(max_total, other_max_total, max(merged)[0])
        min_total = target[0][0] if len(target) == num_windows else 0
        heapq.heappush(
            partitions, (min_total - max_total, partition_id, max_total, target)
        )
    while not np.array_equal(parents, parents[parents]):
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]


def partition_with_capacity(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Run ``partition_balanced`` from the minimum window count, adding more until none overflow."""
    num_windows = _min_window_count(lengths, capacity)
    while True:
        windows = partition_balanced(lengths, num_windows)
        overflow = np.maximum(np.bincount(windows, lengths) - capacity, 0)
        if not overflow.any():
            return windows
        num_windows += max(_min_window_count(overflow, capacity), num_windows // 200)


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's window id, numbered consecutively from 0. No window exceeds ``capacity``.

    With only two or three items per window, one overflowing window would raise the count for the
    whole group. Nearly full windows are therefore finalised and the remaining items are partitioned
    again. That result is used only if it needs fewer windows than the baseline.
    """
    baseline = partition_with_capacity(lengths, capacity)
    assignments = np.empty_like(baseline)
    pending, num_closed = np.arange(len(lengths)), 0
    for threshold in FILL_THRESHOLDS:
        while len(pending):
            windows = partition_balanced(
                lengths[pending], _min_window_count(lengths[pending], capacity)
            )
            totals = np.bincount(windows, lengths[pending])
            is_full = (totals <= capacity) & (totals >= threshold * capacity)
            if not is_full.any():
                break
            packed = is_full[windows]
            assignments[pending[packed]] = (
                num_closed + (np.cumsum(is_full) - 1)[windows[packed]]
            )
            pending = pending[~packed]
            num_closed = num_closed + is_full.sum()
    if len(pending):
        assignments[pending] = num_closed + partition_with_capacity(
            lengths[pending], capacity
        )
    return assignments if assignments.max() < baseline.max() else baseline


def _min_window_count(lengths: np.ndarray, capacity: int) -> int:
    return max(-(-int(lengths.sum()) // capacity), 1)
