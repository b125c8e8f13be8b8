"""A priority queue of integer tuples for use inside a task, with a bound on its memory."""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem

type Entry = tuple[int, ...]

_ENTRIES_PER_READ = 1024


class SpillingQueue:
    """A heap that is written out as a sorted run whenever it holds `capacity` entries.

    Runs are new files in `folder`, and are read back a few entries at a time as their turn comes.
    """

    def __init__(self, folder: str, capacity: int):
        # PyArrow knows Hadoop's scheme for S3 by its plain name.
        self._folder = folder.replace("s3a://", "s3://")
        self._capacity = capacity
        self._heap: list[Entry] = []
        self._runs: list[tuple[Entry, int, Iterator[Entry]]] = []

    def push(self, entry: Entry) -> None:
        heapq.heappush(self._heap, entry)
        if len(self._heap) >= self._capacity:
            self._advance(self._spill())

    def pop_below(self, bound: Entry) -> Iterator[Entry]:
        """Take out every entry that is less than `bound`."""
        while self._heap and self._heap[0] < bound:
            yield heapq.heappop(self._heap)
        while self._runs and self._runs[0][0] < bound:
            entry, _, run = heapq.heappop(self._runs)
            self._advance(run)
            yield entry

    def _advance(self, run: Iterator[Entry]) -> None:
        if (entry := next(run, None)) is not None:
            heapq.heappush(self._runs, (entry, id(run), run))

    def _spill(self) -> Iterator[Entry]:
        columns = zip(*sorted(self._heap), strict=True)
        run = pa.table({str(place): values for place, values in enumerate(columns)})
        self._heap.clear()
        files, folder = FileSystem.from_uri(self._folder)
        files.create_dir(folder)
        file = f"{folder}/{uuid.uuid4().hex}.arrow"
        with (
            files.open_output_stream(file) as sink,
            pa.ipc.new_stream(sink, run.schema) as writer,
        ):
            writer.write_table(run, _ENTRIES_PER_READ)
        return _read_run(files, file)


def _read_run(files: FileSystem, file: str) -> Iterator[Entry]:
    with files.open_input_stream(file) as source:
        for batch in pa.ipc.open_stream(source):
            yield from zip(*batch.to_pydict().values(), strict=True)
