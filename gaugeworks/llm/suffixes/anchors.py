"""Select the suffixes to sort and serialize them for the shuffle.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the start of its 16-byte substring with the
smallest hash (winnowing: Schleimer, Wilkerson and Aiken, 2003). The anchor depends only on the window's bytes, so
equal windows have equal anchors. To find every duplicate, it is therefore enough to sort the suffixes that start at
anchors, each stored with the bytes of the windows anchored there.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gaugeworks.llm.hash_table import HASH_MULTIPLIER
from gaugeworks.llm.tasks import sizes_to_offsets

PREFIX_BYTES = 16
# A suffix's prefix plus an eight-byte salt, which lets splitters divide a long run of equal prefixes.
RANGE_KEY = np.dtype("S24")

_WINDOWS_PER_BLOCK = 2**16
_POSITION_MASK = np.uint64(2**17 - 1)
_ZSTD_LEVEL = 3


@dataclass(frozen=True)
class SuffixLayout:
    """Memory layout of suffix records for duplicates of at least `length` bytes."""

    length: int

    @property
    def reach(self) -> int:
        """Number of bytes in a window outside the prefix of its suffix."""
        return self.length - PREFIX_BYTES

    @property
    def margin(self) -> int:
        """Bytes reserved on each side of the prefix: `reach`, rounded up to a multiple of eight."""
        return -(-self.reach // 8) * 8

    @property
    def width(self) -> int:
        """Size of a padded context in bytes."""
        return PREFIX_BYTES + 2 * self.margin

    @property
    def dtype(self) -> np.dtype:
        """Dtype of a suffix at `position`. `context` is its prefix plus `before` and `after` bytes, zero-padded."""
        context = ("context", np.uint8, (self.width,))
        id_fields = [("doc_id", np.int64), ("variant", np.int64)]
        return np.dtype(
            [
                context,
                *id_fields,
                ("position", np.int32),
                ("before", np.int16),
                ("after", np.int16),
            ]
        )

    def in_context(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes in each suffix's context."""
        offsets = np.arange(-self.margin, self.width - self.margin, dtype=np.int16)
        return (offsets >= -before[:, None]) & (offsets < PREFIX_BYTES + after[:, None])


def anchored_suffixes(
    texts: Sequence[bytes],
    doc_ids: np.ndarray,
    variants: np.ndarray,
    layout: SuffixLayout,
) -> Iterator[np.ndarray]:
    """Yield blocks of suffixes that start at anchors. Every window of every text belongs to exactly one suffix."""
    margin, width = layout.margin, layout.width
    padded = np.frombuffer(b"".join((bytes(margin), *texts, bytes(width))), np.uint8)
    offsets = sizes_to_offsets(map(len, texts))
    num_windows = offsets[-1] - layout.length + 1
    for begin in range(0, num_windows, _WINDOWS_PER_BLOCK):
        end = min(begin + _WINDOWS_PER_BLOCK, num_windows)
        anchors = begin + _find_anchors(
            padded[margin + begin : margin + end + layout.length - 1], layout.reach + 1
        )
        # Find runs of windows that share an anchor and start in the same text.
        is_run_start = np.concatenate(([True], anchors[1:] != anchors[:-1]))
        is_run_start[offsets[(offsets >= begin) & (offsets < end)] - begin] = True
        first = begin + np.flatnonzero(is_run_start)
        text_idx = np.searchsorted(offsets, first, "right") - 1
        last = np.minimum(
            np.append(first[1:], end) - 1, offsets[text_idx + 1] - layout.length
        )
        first, last, text_idx = (
            column[first <= last] for column in (first, last, text_idx)
        )

        positions = anchors[first - begin]
        suffixes = np.empty(len(positions), layout.dtype)
        suffixes["doc_id"], suffixes["variant"] = doc_ids[text_idx], variants[text_idx]
        suffixes["position"] = positions - offsets[text_idx]
        suffixes["before"], suffixes["after"] = (
            positions - first,
            last + layout.reach - positions,
        )
        mask = layout.in_context(suffixes["before"], suffixes["after"])
        suffixes["context"] = sliding_window_view(padded, width)[positions] * mask
        yield suffixes


def range_keys(suffixes: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    """Return the salted range-partitioning key of each suffix."""
    salt = (
        suffixes["doc_id"].astype(np.uint64) * HASH_MULTIPLIER
        + suffixes["position"].astype(np.uint64)
    ) * HASH_MULTIPLIER
    prefix = suffixes["context"][:, layout.margin : layout.margin + PREFIX_BYTES]
    return (
        np.hstack((prefix, salt.astype(">u8").view(np.uint8).reshape(-1, 8)))
        .view(RANGE_KEY)
        .ravel()
    )


def pack(suffixes: np.ndarray, layout: SuffixLayout) -> tuple[bytes, bytes]:
    """Serialize suffixes into two compressed buffers: the unpadded contexts and the other fields, byte-transposed."""
    codec = pa.Codec("zstd", _ZSTD_LEVEL)
    records = suffixes.view(np.uint8).reshape(len(suffixes), -1)
    text = suffixes["context"][layout.in_context(suffixes["before"], suffixes["after"])]
    return codec.compress(text, asbytes=True), codec.compress(
        records[:, layout.width :].T.tobytes(), asbytes=True
    )


def unpack(text: bytes, fields: bytes, layout: SuffixLayout, out: np.ndarray) -> None:
    """Deserialize the output of `pack` into `out`, which must be zeroed and have one record per suffix."""
    byte_planes = out.view(np.uint8).reshape(len(out), -1)[:, layout.width :].T
    byte_planes[...] = np.frombuffer(
        pa.decompress(fields, byte_planes.size, "zstd"), np.uint8
    ).reshape(byte_planes.shape)
    mask = layout.in_context(out["before"], out["after"])
    out["context"][mask] = np.frombuffer(
        pa.decompress(text, np.count_nonzero(mask), "zstd"), np.uint8
    )


def _find_anchors(data: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return the position of the leftmost minimum-hash prefix among each window's `num_candidates` prefixes."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * HASH_MULTIPLIER
    words ^= words >> np.uint64(32)
    ranks = (
        words[:-8] * HASH_MULTIPLIER + words[8:]
    ) * HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(len(words) - 8, dtype=np.uint64)
    covered = 1
    while step := min(covered, num_candidates - covered):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered += step
    return (ranks & _POSITION_MASK).view(np.int64)
