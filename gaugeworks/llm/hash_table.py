"""A compact, read-only hash table from 64-bit keys to numeric values, with vectorized lookups.

The table is a single NumPy array, so it is cheap to broadcast and does not need to be rebuilt on workers.
"""

import numpy as np

# Fibonacci hashing: multiplying by 2^64 divided by the golden ratio spreads keys evenly over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_table(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build a linear-probing table of distinct int64 keys with load factor <= 0.5. Earlier keys need fewer probes."""
    capacity = 2 ** max(2 * len(keys) - 1, 1).bit_length()
    table = np.zeros(
        capacity, [("key", np.int64), ("value", values.dtype), ("used", np.bool_)]
    )
    slots = _hash_to_slots(keys, capacity)
    while len(keys):
        candidates = np.flatnonzero(~table["used"][slots])
        target_slots, first_indices = np.unique(slots[candidates], return_index=True)
        inserted = candidates[first_indices]
        (
            table["key"][target_slots],
            table["value"][target_slots],
            table["used"][target_slots],
        ) = (keys[inserted], values[inserted], True)
        keys, values, slots = (
            np.delete(array, inserted)
            for array in (keys, values, (slots + 1) % capacity)
        )
    return table


def look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value for each key (zero if missing) and a boolean mask of the keys that were found."""
    slots = _hash_to_slots(keys, len(table))
    entries = table.take(slots)
    values = entries["value"].copy()
    found = entries["used"].copy()
    pending = np.flatnonzero(found & (entries["key"] != keys))
    while len(pending):
        slots[pending] += 1
        entries = table.take(slots[pending], mode="wrap")
        values[pending], found[pending] = entries["value"], entries["used"]
        pending = pending[entries["used"] & (entries["key"] != keys[pending])]
    return values, found


def _hash_to_slots(keys: np.ndarray, capacity: int) -> np.ndarray:
    return (
        keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(65 - capacity.bit_length())
    ).view(np.int64)
