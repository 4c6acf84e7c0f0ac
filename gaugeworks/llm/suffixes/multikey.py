"""Multikey quicksort (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings", 1997)."""

import numpy as np


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a matrix's rows, and the longest common prefix (LCP) array.

    The LCP array holds the number of leading columns that each sorted row shares with the previous one.

    Each partition is split three ways around a pivot in its current column, and only the equal partition advances to
    the next column. The split is vectorized across all active partitions, so Python loops once per level.
    """
    num_rows, num_cols = keys.shape
    order = np.arange(num_rows)
    lcp = np.full(num_rows, num_cols)
    lcp[:1] = 0
    if num_rows < 2:
        return order, lcp
    rng = np.random.default_rng(0)
    rows, values = order.copy(), keys[:, 0].copy()
    # Output offset, size and current column of each active partition.
    offsets = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while len(rows):
        starts = np.cumsum(sizes) - sizes
        pivots = np.repeat(values[starts + rng.integers(2**31) % sizes], sizes)
        sides = (values >= pivots).view(np.uint8) + (values > pivots)
        less, greater = (
            np.add.reduceat(sides == side, starts, dtype=np.int64) for side in (0, 2)
        )
        equal = sizes - less - greater
        lcp[(offsets + less)[less > 0]] = depths[less > 0]
        lcp[(offsets + less + equal)[greater > 0]] = depths[greater > 0]

        by_side = np.argsort(sides, kind="stable")
        rows, values = rows[by_side], values[by_side]
        equal_slice = slice(less.sum(), len(rows) - greater.sum())
        values[equal_slice] = keys[
            rows[equal_slice], np.repeat(np.minimum(depths + 1, num_cols - 1), equal)
        ]
        offsets = np.concatenate((offsets, offsets + less, offsets + less + equal))
        sizes = np.concatenate((less, equal, greater))
        depths = np.concatenate((depths, depths + 1, depths))

        is_active = (sizes > 1) & (depths < num_cols)
        is_active_row = np.repeat(is_active, sizes)
        done_sizes = sizes[~is_active]
        order[
            np.repeat(
                offsets[~is_active] - np.cumsum(done_sizes) + done_sizes, done_sizes
            )
            + np.arange(done_sizes.sum())
        ] = rows[~is_active_row]
        rows = rows[is_active_row]
        values = values[is_active_row]
        offsets = offsets[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
    return order, lcp
