"""Sort a bucket of suffixes and find duplicate substrings from the sorted order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gaugeworks.llm.suffixes.anchors import PREFIX_BYTES, SuffixLayout
from gaugeworks.llm.suffixes.multikey import multikey_quicksort

# Each row is a text span. A null `window` marks a confirmed duplicate. Otherwise the span is the bucket's first
# occurrence of that window, which may also appear in an adjacent bucket.
MATCH_SCHEMA = "doc_id BIGINT, variant BIGINT, start INT, stop INT, window BINARY"

_PREFIX_WORDS = PREFIX_BYTES // 8


def find_bucket_matches(
    suffixes: np.ndarray, splitters: np.ndarray, layout: SuffixLayout
) -> Iterator[pa.RecordBatch]:
    """Yield `MATCH_SCHEMA` batches for the bucket bounded by `splitters`."""
    words = suffixes["context"].view(">u8")
    prefix_start = layout.margin // 8
    order, lcp = multikey_quicksort(_sort_keys(suffixes, words, prefix_start))
    # Most duplicates are suffixes whose entire contexts are equal.
    is_duplicate = _has_earlier_document(
        suffixes["doc_id"][order], np.cumsum(lcp <= words.shape[1])
    )
    duplicates = suffixes[order[is_duplicate]]
    yield _build_match_batch(
        duplicates, -duplicates["before"], PREFIX_BYTES + duplicates["after"]
    )

    # The other suffixes can share a window only if they match for half of `reach` after or before the prefix.
    half_reach = (layout.reach + 1) // 2 // 8
    rows = order[~is_duplicate]
    doc_ids = suffixes["doc_id"][rows]
    prefix_runs, extended_runs = (
        np.cumsum(lcp < depth)[~is_duplicate]
        for depth in (_PREFIX_WORDS, _PREFIX_WORDS + half_reach)
    )
    is_candidate = _spans_documents(doc_ids, extended_runs)
    lookback_idx = np.flatnonzero(
        _spans_documents(doc_ids, prefix_runs)
        & (suffixes["before"][rows] >= 8 * half_reach)
    )
    preceding = words[rows[lookback_idx], prefix_start - half_reach : prefix_start]
    order, lcp = multikey_quicksort(
        np.column_stack((prefix_runs[lookback_idx].view(np.uint64), preceding))
    )
    is_candidate[lookback_idx[order]] |= _spans_documents(
        doc_ids[lookback_idx[order]], np.cumsum(lcp <= half_reach)
    )

    on_boundary = np.zeros(len(rows), np.bool_)
    for prefix in splitters.view(">u8").reshape(-1, _PREFIX_WORDS + 1)[
        :, :_PREFIX_WORDS
    ]:
        on_boundary |= (
            words[rows, prefix_start : prefix_start + _PREFIX_WORDS] == prefix
        ).all(axis=1)
    selected = is_candidate | on_boundary
    yield from _find_window_matches(
        suffixes[rows[selected]], on_boundary[selected], layout
    )


def _sort_keys(
    suffixes: np.ndarray, words: np.ndarray, prefix_start: int
) -> np.ndarray:
    """Build keys that sort by suffix, then by preceding bytes, then by context size."""
    keys = np.empty((len(words), words.shape[1] + 1), np.uint64)
    keys[:, : -prefix_start - 1], keys[:, -prefix_start - 1 : -1] = (
        words[:, prefix_start:],
        words[:, :prefix_start],
    )
    keys[:, -1] = suffixes["before"].astype(np.int64) << 16 | suffixes["after"]
    return keys


def _find_window_matches(
    suffixes: np.ndarray, on_boundary: np.ndarray, layout: SuffixLayout
) -> Iterator[pa.RecordBatch]:
    """Find matches by sorting windows. Equal windows have equal anchor offsets, so each offset is sorted separately."""
    for offset in range(layout.reach + 1):
        rows = np.flatnonzero(
            (suffixes["before"] >= offset)
            & (suffixes["after"] >= layout.reach - offset)
        )
        start = layout.margin - offset
        windows = np.zeros((len(rows), PREFIX_BYTES + layout.margin), np.uint8)
        windows[:, : layout.length] = suffixes["context"][
            rows, start : start + layout.length
        ]
        order, lcp = multikey_quicksort(windows.view(">u8").astype(np.uint64))
        rows = rows[order]
        is_duplicate = _has_earlier_document(
            suffixes["doc_id"][rows], np.cumsum(lcp < windows.shape[1] // 8)
        )
        yield _build_match_batch(
            suffixes[rows[is_duplicate]], -offset, layout.length - offset
        )
        unresolved = ~is_duplicate & on_boundary[rows]
        yield _build_match_batch(
            suffixes[rows[unresolved]],
            -offset,
            layout.length - offset,
            windows[order[unresolved]],
        )


def _has_earlier_document(doc_ids: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose run contains a smaller document id."""
    return doc_ids > _reduce_over_runs(np.minimum, doc_ids, run_ids)


def _spans_documents(doc_ids: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose run spans multiple documents."""
    return _reduce_over_runs(
        np.logical_or, _has_earlier_document(doc_ids, run_ids), run_ids
    )


def _reduce_over_runs(
    ufunc: np.ufunc, values: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(np.diff(run_ids, prepend=-1))
    return np.repeat(
        ufunc.reduceat(values, starts), np.diff(starts, append=len(run_ids))
    )


def _build_match_batch(
    suffixes: np.ndarray,
    start: np.ndarray | int,
    stop: np.ndarray | int,
    windows: np.ndarray | None = None,
) -> pa.RecordBatch:
    window = (
        pa.nulls(len(suffixes), pa.binary())
        if windows is None
        else pa.array(map(bytes, windows), pa.binary())
    )
    position = suffixes["position"]
    columns = [
        suffixes["doc_id"].copy(),
        suffixes["variant"].copy(),
        position + start,
        position + stop,
        window,
    ]
    return pa.record_batch(
        columns, names=["doc_id", "variant", "start", "stop", "window"]
    )
