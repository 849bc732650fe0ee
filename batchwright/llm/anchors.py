"""Anchor hashes of fixed-length byte windows, used to find duplicate windows in a corpus.

A window's anchor is its minimizer (Schleimer et al., 2003): the minimum hash over its k-grams,
where k is at most a third of the window size. It depends only on the window's bytes, and adjacent
windows usually share it, so a text has far fewer anchors than windows.
"""

import numpy as np
import pyarrow as pa

from batchwright.llm.arrays import (
    sliding_int64_view,
    to_list_array,
    mix,
    find_run_bounds,
)

MIN_WINDOW = 24
ANCHOR_RUNS_SCHEMA = (
    "array<struct<anchor: long, start: int, n_windows: int, recurs: boolean>>"
)

_WINDOWS_PER_CHUNK = 1 << 16


def compute_anchor_runs(texts: list[bytes], window_size: int) -> pa.Array:
    """Return, for each text, the runs of consecutive windows that share an anchor.

    `recurs` flags runs in which the anchor occurs more than once, as in periodic text. Only these
    runs can contain duplicate windows.
    """
    runs, run_counts = [_compute_chunk_runs(bytes(window_size), window_size, 0)], []
    for text in texts:
        chunk_starts = range(0, len(text) - window_size + 1, _WINDOWS_PER_CHUNK)
        text_runs = [
            _compute_chunk_runs(
                text[start : start + _WINDOWS_PER_CHUNK + window_size - 1],
                window_size,
                start,
            )
            for start in chunk_starts
        ]
        run_counts.append(sum(len(anchors) for anchors, *_ in text_runs))
        runs += text_runs
    # Drop the placeholder first run, which only sets the dtypes when no text is long enough.
    columns = [np.concatenate(column)[1:] for column in zip(*runs)]
    field_names = ["anchor", "start", "n_windows", "recurs"]
    return to_list_array(pa.StructArray.from_arrays(columns, field_names), run_counts)


def _compute_chunk_runs(
    text: bytes, window_size: int, offset: int
) -> tuple[np.ndarray, ...]:
    hashes = mix(sliding_int64_view(text).copy())
    kgram_size = 8
    while 2 * kgram_size <= window_size // 3:
        hashes = (
            hashes[:-kgram_size] * np.uint64(0x9E3779B97F4A7C15 + 2 * kgram_size)
            + hashes[kgram_size:]
        )
        kgram_size *= 2

    min_hashes = hashes
    span = 1
    kgrams_per_window = window_size - kgram_size + 1
    while span < kgrams_per_window:
        step = min(span, kgrams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    bounds = find_run_bounds(min_hashes)
    # An anchor at the start of a window slides out of the next one, so the run only continues if
    # the anchor occurs again.
    starts_with_anchor = hashes[: len(min_hashes)] == min_hashes
    starts_with_anchor[bounds[1:] - 1] = False
    starts = bounds[:-1]
    return (
        min_hashes[starts].view(np.int64),
        (starts + offset).astype(np.int32),
        (bounds[1:] - starts).astype(np.int32),
        np.logical_or.reduceat(starts_with_anchor, starts),
    )
