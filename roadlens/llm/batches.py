"""Helpers for Python tasks that see a table as a stream of pandas batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def pieces(frames: Iterable[pd.DataFrame], column: str, size: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut batches so that a piece holds about ``size`` characters of ``column`` at most.

    Nulls in ``column`` become empty texts. One text longer than ``size`` is a
    piece of its own, so memory follows the longest text, not the batch.
    """
    for frame in frames:
        if not len(frame):
            continue
        frame = frame.assign(**{column: frame[column].fillna("")})
        ends = np.cumsum(frame[column].str.len().to_numpy(dtype=np.int64))
        cuts = np.flatnonzero(np.diff((ends - 1) // size)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(frame)], strict=True):
            yield frame.iloc[start:stop].reset_index(drop=True)
