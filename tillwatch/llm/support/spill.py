"""Spill storage for a single task attempt, on the local disks Spark uses for its own spills.

Spill files are anonymous and are deleted when the attempt ends. No other task reads them, so a
retry rebuilds anything lost in an executor failure.
"""

import math
import os
import tempfile
from typing import BinaryIO

import numpy as np

_MAX_RUNS_IN_MEMORY = 12


def spill_file() -> BinaryIO:
    """Create an empty temporary file for spilled data."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def zeros(memory_items: int, *shape: int, dtype: type = np.int32) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if its last axis exceeds `memory_items`."""
    if shape[-1] <= memory_items:
        return np.zeros(shape, dtype)
    with spill_file() as file:
        file.truncate(math.prod(shape) * np.dtype(dtype).itemsize)
        return np.asarray(np.memmap(file, dtype, "r+", shape=shape))


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    if len(runs) == 1:
        return runs[0]
    tuples = np.concatenate(runs, axis=1)
    return tuples.take(tuples[0].argsort(kind="stable"), axis=1)


class DiskQueue:
    """A disk-backed priority queue of integer tuples that keeps about `memory_items` of them in memory.

    Tuples are pushed and popped in blocks: arrays with one row per field and the keys in the first
    row. The queue is a set of sorted runs. New runs are merged in memory and spilled to disk when
    they exceed the memory limit. Each run is read once, sequentially.
    """

    def __init__(self, memory_items: int, initial: np.ndarray):
        """Initialise the queue from the sorted run `initial`, which may be memory-mapped and is not copied."""
        self._memory_items = memory_items
        self._fresh: list[np.ndarray] = []
        self._stored = [initial] if initial.size else []

    def __bool__(self) -> bool:
        return bool(self._fresh or self._stored)

    def push(self, new_run: np.ndarray) -> None:
        """Add a non-empty run of tuples, already sorted by key."""
        self._fresh.append(new_run)
        if sum(run.shape[1] for run in self._fresh) > self._memory_items:
            merged = _merge_runs(self._fresh)
            self._stored.append(zeros(0, *merged.shape, dtype=np.int64))
            self._stored[-1][:], self._fresh = merged, []
        elif len(self._fresh) > _MAX_RUNS_IN_MEMORY:
            self._fresh.sort(key=np.size)
            num_short_runs = sum(
                run.size <= 2 * self._fresh[_MAX_RUNS_IN_MEMORY // 2].size
                for run in self._fresh
            )
            self._fresh[:num_short_runs] = [_merge_runs(self._fresh[:num_short_runs])]

    def pop(self, max_per_run: int) -> np.ndarray:
        """Remove and return the smallest tuples in key order: at least one, and at most `max_per_run` per run."""
        runs = self._fresh + self._stored
        max_per_run = max(1, min(max_per_run, self._memory_items // len(runs)))
        max_key = min(
            (run[0, max_per_run - 1] for run in runs if run.shape[1] > max_per_run),
            default=2**63 - 1,
        )
        popped = []
        for run_list in (self._fresh, self._stored):
            splits = [
                (run, run[0, :max_per_run].searchsorted(max_key, "right"))
                for run in run_list
            ]
            popped += [run[:, :split_idx] for run, split_idx in splits if split_idx]
            run_list[:] = [
                run[:, split_idx:]
                for run, split_idx in splits
                if split_idx < run.shape[1]
            ]
        return _merge_runs(popped)
