"""Sequences and priority queues of integer records that spill to disk when a task exceeds its memory budget.

Records are processed in *blocks*: 2-D arrays with one row per field and one column per record. Spill files
are immutable once written, so they can be stored on any file system that Arrow supports.
"""

import sys
import uuid
import weakref
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple, Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from barsignal.llm.arrays import argsort_rows, concat_ranges

_CODEC = "zstd"
# Larger blocks do not fit in the CPU cache.
_MAX_BLOCK_RECORDS = 1 << 15


def new_block(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Copy records into a new block, using int32 if the values fit with headroom and int64 otherwise."""
    if isinstance(fields, np.ndarray) and fields.dtype == np.int32:
        return fields.copy()
    wide_fields = (
        field for field in map(np.asarray, fields) if field.size and field.itemsize > 4
    )
    fits_int32 = all(
        -(2**30) < field.min() and field.max() < 2**30 for field in wide_fields
    )
    return np.array(fields, np.int32 if fits_int32 else np.int64, order="C")


class Workspace:
    """The memory budget and spill directory shared by a task's tapes.

    When used as a context manager, it deletes its remaining spill files on exit.
    """

    def __init__(self, spill_dir: str, memory_bytes: int):
        self.folder = spill_dir
        self.memory_bytes = memory_bytes
        self.block_records = min(max(memory_bytes >> 9, 8), _MAX_BLOCK_RECORDS)
        self.spilled_bytes = 0
        self._held_at_most = 0
        self._tapes: weakref.WeakSet[Tape] = weakref.WeakSet()
        self._files: weakref.WeakSet[_SpillFile] = weakref.WeakSet()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for file in list(self._files):
            file.remove()

    def charge(self, tape: "Tape", n_bytes: int) -> None:
        """Track a tape's additional memory usage and spill the largest tapes if the budget is exceeded."""
        self._tapes.add(tape)
        self._held_at_most += n_bytes
        if self._held_at_most > self.memory_bytes:
            tapes_by_size = sorted(self._tapes, key=lambda t: t.held_bytes)
            self._held_at_most = sum(t.held_bytes for t in tapes_by_size)
            while self._held_at_most > self.memory_bytes * 7 // 8:
                largest_tape = tapes_by_size.pop()
                self._held_at_most -= largest_tape.held_bytes
                self.spilled_bytes += largest_tape.held_bytes
                self._files.add(file := _SpillFile(*self._location))
                largest_tape.spill(file)

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        uri = (
            f"file://{self.folder}"
            if self.folder.startswith("/")
            else self.folder.replace("s3a://", "s3://")
        )
        file_system, path = FileSystem.from_uri(quote(uri, safe=":/@"))
        file_system.create_dir(path)
        return file_system, path


class _SpillFile:
    """A temporary file that is deleted as soon as no tape references it."""

    def __init__(self, file_system: FileSystem, spill_dir: str):
        self.file_system = file_system
        self.path = f"{spill_dir}/{uuid.uuid4().hex}.spill"
        self.remove = lambda: None

    def create(self) -> pa.NativeFile:
        output = self.file_system.open_output_stream(self.path)
        self.remove = weakref.finalize(self, self.file_system.delete_file, self.path)
        return output


class _StoredBlock(NamedTuple):
    file: _SpillFile
    offset: int
    n_bytes: int
    shape: tuple[int, int]
    dtype: np.dtype

    def load(self) -> np.ndarray:
        with self.file.file_system.open_input_file(self.file.path) as source:
            compressed = source.read_at(self.n_bytes, self.offset)
        decompressed = pa.decompress(
            compressed, self.shape[0] * self.shape[1] * self.dtype.itemsize, _CODEC
        )
        return np.frombuffer(decompressed, self.dtype).reshape(self.shape)


class Tape:
    """An append-only sequence of records that can be read in either direction."""

    def __init__(self, workspace: Workspace, n_fields: int, blocks: Iterable = ()):
        self.workspace = workspace
        self.n_fields = n_fields
        self.held_bytes = 0
        self._blocks: list[np.ndarray | _StoredBlock] = []
        self._offsets = [0]
        self._n_stored = 0
        for block in blocks:
            self.append(block)

    def __len__(self) -> int:
        return self._offsets[-1]

    def append(self, fields: Sequence[np.ndarray]) -> None:
        """Append a copy of the records."""
        block = new_block(fields)
        if block.size:
            self._blocks.append(block)
            self._offsets.append(len(self) + block.shape[1])
            self.held_bytes += sys.getsizeof(block)
            self.workspace.charge(self, sys.getsizeof(block))

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return a copy of the records in ``[start, stop)``, clamped to the tape's bounds."""
        start = max(start, 0)
        stop = len(self) if stop is None else min(stop, len(self))
        parts = []
        for index in range(
            bisect_right(self._offsets, start) - 1, bisect_left(self._offsets, stop)
        ):
            block = self._blocks[index]
            offset = self._offsets[index]
            block = block.load() if isinstance(block, _StoredBlock) else block
            parts.append(block[:, max(start - offset, 0) : stop - offset])
        common_dtype = np.result_type(np.int32, *{part.dtype for part in parts})
        records = np.empty((self.n_fields, max(stop - start, 0)), common_dtype)
        return np.concatenate(parts, axis=1, out=records) if parts else records

    def forwards(self) -> Iterator[np.ndarray]:
        """Iterate over all records in blocks of ``workspace.block_records``."""
        step = self.workspace.block_records
        return (self.read(start, start + step) for start in range(0, len(self), step))

    def backwards(self) -> Iterator[np.ndarray]:
        """Iterate over all records in reverse order, one block at a time."""
        step = self.workspace.block_records
        return (
            self.read(stop - step, stop)[:, ::-1] for stop in range(len(self), 0, -step)
        )

    def spill(self, file: _SpillFile) -> None:
        """Spill in-memory records to a file, rebatching them into full-size blocks."""
        step = self.workspace.block_records
        spilled_blocks = []
        starts = range(self._offsets[self._n_stored], len(self), step)
        with file.create() as output:
            for start in starts:
                block = self.read(start, start + step)
                compressed = pa.compress(block.data.cast("B"), _CODEC)
                spilled_blocks.append(
                    _StoredBlock(
                        file, output.tell(), compressed.size, block.shape, block.dtype
                    )
                )
                output.write(compressed)
        self._blocks[self._n_stored :], self._offsets[self._n_stored :] = (
            spilled_blocks,
            [*starts, len(self)],
        )
        self._n_stored, self.held_bytes = len(self._blocks), 0


class BucketQueue:
    """A priority queue with one FIFO tape per key range.

    Bucket ``i`` holds the keys in ``[bounds[i], bounds[i + 1])``. As long as no record is pushed below
    the bucket being drained, each record is written and read once and no merge is needed.
    """

    def __init__(
        self,
        workspace: Workspace,
        n_fields: int,
        bounds: Sequence[int],
        key_field: int = 0,
    ):
        self.bounds = np.asarray(bounds)
        self._key_field = key_field
        self._new_tape = partial(Tape, workspace, n_fields)
        self._buckets: dict[int, Tape] = defaultdict(self._new_tape)

    def push(self, fields: Sequence[np.ndarray]) -> None:
        """Add records in any order."""
        block = fields if isinstance(fields, np.ndarray) else new_block(fields)
        self.push_sorted(block.take(argsort_rows(block[self._key_field]), axis=1))

    def push_sorted(self, fields: Sequence[np.ndarray]) -> None:
        """Add records that are already sorted by key."""
        block = fields if isinstance(fields, np.ndarray) else new_block(fields)
        offsets = block[self._key_field].searchsorted(self.bounds)
        for bucket in np.flatnonzero(np.diff(offsets)):
            self._buckets[bucket].append(
                block[:, offsets[bucket] : offsets[bucket + 1]]
            )

    def next_slots(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Return the position each key would have within its bucket if these keys were pushed next."""
        sizes = [
            len(self._buckets.get(bucket, ())) for bucket in range(len(self.bounds) - 1)
        ]
        return concat_ranges(
            np.array(sizes), np.diff(sorted_keys.searchsorted(self.bounds))
        )

    def pop(self, bucket: int) -> Tape:
        """Remove and return a bucket's current records."""
        return self._buckets.pop(bucket, None) or self._new_tape()

    def drain(self) -> Iterator[tuple[int, Tape]]:
        """Pop and yield the lowest non-empty bucket until the queue is empty."""
        while self._buckets:
            min_bucket = min(self._buckets)
            yield min_bucket, self.pop(min_bucket)


class TapeLookup:
    """Random access to a tape. Requests are sorted by page if the tape is too large to hold in memory."""

    def __init__(self, table: Tape):
        self._table = table
        self._page = max(table.workspace.memory_bytes // (16 * table.n_fields), 8)
        # Transpose so that fetching a record touches one cache line rather than one per field.
        self._resident = table.read().T.copy() if len(table) <= self._page else None

    def __call__(self, requests: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield one block of records for each non-empty array of record indices."""
        if self._resident is not None:
            return (
                self._resident.take(indices, axis=0).T.copy() for indices in requests
            )
        return self._by_sorting(requests)

    def _by_sorting(self, requests: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        table, page_size = self._table, self._page
        request_queue = BucketQueue(
            table.workspace, 3, range(0, len(table) + page_size, page_size)
        )
        n_requests = 0
        for indices in requests:
            request_queue.push(
                [indices, np.full(len(indices), n_requests), np.arange(len(indices))]
            )
            n_requests += 1
        result_queue = BucketQueue(
            table.workspace, 2 + table.n_fields, range(n_requests + 1)
        )
        for bucket, page_requests in request_queue.drain():
            records = table.read(bucket * page_size, (bucket + 1) * page_size)
            for block in page_requests.forwards():
                result_queue.push(
                    np.vstack(
                        [block[1:], records.take(block[0] - bucket * page_size, axis=1)]
                    )
                )
        for _, results in result_queue.drain():
            block = results.read()
            yield block[2:].take(argsort_rows(block[1]), axis=1)
