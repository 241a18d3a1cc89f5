"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
from pyarrow import fs

from driftgate.llm.tasks import resolve_location, find_runs

# Maximum number of values a queue yields per block, and maximum bit width of each value.
BLOCK_SIZE = 1 << 14
VALUE_BITS = 41


class ScratchSpace:
    """A memory budget backed by a dedicated spill directory under ``location``.

    The directory is created lazily, deleted on exit and unique to each task attempt.

    Attributes:
        share: Maximum bytes that a single array or queue may hold in memory.
        spilled_bytes: Total bytes spilled to disk so far.
    """

    def __init__(self, location: str, memory_bytes: int) -> None:
        self.memory_bytes = memory_bytes
        self.share = memory_bytes // 4
        self.spilled_bytes = 0
        self._location = f"{location}/{uuid.uuid4().hex}"
        self._opened: tuple[fs.FileSystem, str] | None = None
        self._numbers = count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        if self._opened:
            filesystem, spill_dir = self._opened
            filesystem.delete_dir(spill_dir)

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        """Return a zeroed array, memory-mapped if it exceeds ``share`` and storage is mounted."""
        size_bytes = size * np.dtype(dtype).itemsize
        if size_bytes > self.share:
            filesystem, path = self._new_file()
            if isinstance(filesystem, fs.LocalFileSystem):
                mapped = np.memmap(path, dtype, "w+", shape=size)
                os.unlink(path)
                self.spilled_bytes += size_bytes
                return mapped.view(np.ndarray)
        return np.zeros(size, dtype)

    def joined(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate byte arrays whose total size is not known in advance."""
        buffered, spill_paths, size = [], [], 0
        for chunk in chunks:
            size += len(chunk)
            if size <= self.share:
                buffered.append(chunk)
            else:
                spill_paths.append(self.save(chunk))
        result, offset = self.zeros(size, np.uint8), 0
        for chunk in chain(
            buffered, (self.take(path, np.uint8) for path in spill_paths)
        ):
            result[offset : offset + len(chunk)] = chunk
            offset += len(chunk)
        return result

    def save(self, entries: np.ndarray) -> str:
        filesystem, path = self._new_file()
        with filesystem.open_output_stream(path) as stream:
            stream.write(entries.data)
        self.spilled_bytes += entries.nbytes
        return path

    def take(self, path: str, dtype: type = np.int64) -> np.ndarray:
        """Read an array written by ``save`` and delete its spill file."""
        filesystem, _ = self._opened
        with filesystem.open_input_stream(path) as stream:
            entries = np.frombuffer(stream.read(), dtype)
        filesystem.delete_file(path)
        return entries

    def _new_file(self) -> tuple[fs.FileSystem, str]:
        if not self._opened:
            self._opened = resolve_location(self._location)
            self._opened[0].create_dir(self._opened[1])
        filesystem, spill_dir = self._opened
        return filesystem, f"{spill_dir}/{next(self._numbers)}"


class RankQueue:
    """A disk-backed priority queue keyed by the ranks in ``range(size)``, each used exactly once.

    Only the current page of ranks is sorted. Entries for later pages are buffered unsorted and
    spill to disk once they exceed the memory budget, so each is written and read at most once.
    """

    def __init__(self, scratch: ScratchSpace, size: int) -> None:
        self._scratch, self._size = scratch, size
        self._page_bits = min(
            max((scratch.share // 32).bit_length() - 1, 4), 63 - VALUE_BITS
        )
        self._page_size = 1 << self._page_bits
        self._page_end = self._page_size
        self._values = np.empty(min(size, self._page_size), np.int64)
        self._present = np.zeros(len(self._values), bool)
        self._inbox: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        self._files: dict[int, list[str]] = defaultdict(list)
        self._inbox_size = self._waiting_bytes = 0

    def push(self, ranks: np.ndarray, values: np.ndarray) -> None:
        """Enqueue values. ``ranks`` must be ascending and greater than any rank already popped."""
        split = ranks.searchsorted(self._page_end)
        self._place(ranks[:split] & (self._page_size - 1), values[:split])
        if split < len(ranks):
            self._inbox.append((ranks[split:], values[split:]))
            self._inbox_size += len(ranks)
            if self._inbox_size > self._page_size // 4:
                self._distribute()

    def drain(self) -> Iterator[np.ndarray]:
        """Pop all values in rank order, ending each block before any rank not yet pushed."""
        for page_start in range(0, self._size, self._page_size):
            if page_start:
                self._open_page(page_start >> self._page_bits)
            cursor = 0
            length = min(self._page_size, self._size - page_start)
            while cursor < length:
                is_present = self._present[cursor : min(cursor + BLOCK_SIZE, length)]
                if not is_present[0]:
                    raise LookupError(f"rank {page_start + cursor} was never pushed")
                num_ready = int(is_present.argmin()) or len(is_present)
                yield self._values[cursor : cursor + num_ready]
                cursor += num_ready

    def _place(self, slots: np.ndarray, values: np.ndarray) -> None:
        self._values[slots] = values
        self._present[slots] = True

    def _distribute(self) -> None:
        ranks, values = map(np.concatenate, zip(*self._inbox))
        self._inbox, self._inbox_size = [], 0
        pages = (ranks >> self._page_bits).astype(
            np.min_scalar_type(self._size >> self._page_bits)
        )
        order = pages.argsort(kind="stable")
        pages = pages[order]
        entries = (ranks & (self._page_size - 1)) << VALUE_BITS | values
        for start, length in zip(*find_runs(pages)):
            self._waiting[int(pages[start])].append(
                entries[order[start : start + length]]
            )
        self._waiting_bytes += entries.nbytes
        # Spill the highest pages first, since they are needed last.
        while self._waiting_bytes > self._scratch.share:
            page = max(self._waiting)
            self._files[page].append(
                self._scratch.save(np.concatenate(self._release(page)))
            )

    def _release(self, page: int) -> list[np.ndarray]:
        chunks = self._waiting.pop(page, [])
        self._waiting_bytes -= sum(chunk.nbytes for chunk in chunks)
        return chunks

    def _open_page(self, page: int) -> None:
        if self._inbox:
            self._distribute()
        self._present[:] = False
        self._page_end += self._page_size
        for entries in (
            *self._release(page),
            *map(self._scratch.take, self._files.pop(page, [])),
        ):
            self._place(entries >> VALUE_BITS, entries & ((1 << VALUE_BITS) - 1))
