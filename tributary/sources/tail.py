"""A streaming source that tails growing text files from byte offsets.

Each micro-batch reads, for every file, the bytes between the offset saved
in the query checkpoint and the last complete line now on disk; one input
partition per file range, read on the executors. Only file sizes and the
few bytes before the end are looked at on the Spark driver. A line is
emitted once its newline is present, decoded whole as UTF-8, and prefixed
with its file number. Delivery is at-least-once: a crash between emitting
and saving the offset replays the range.
"""

from __future__ import annotations

import os
import re

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "file_no int, byte_offset bigint, text string"


class _Range(InputPartition):
    def __init__(self, path: str, file_no: int, start: int, end: int):
        self.path, self.file_no, self.start, self.end = path, file_no, start, end


def _complete_end(path: str, size: int, start: int, probe: int = 65536) -> int:
    """Byte position just after the last newline at or before ``size``."""
    if size <= start:
        return start
    with open(path, "rb") as fh:
        pos = size
        while pos > start:
            lo = max(start, pos - probe)
            fh.seek(lo)
            chunk = fh.read(pos - lo)
            idx = chunk.rfind(b"\n")
            if idx >= 0:
                return lo + idx + 1
            pos = lo
    return start


class TailFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.root = options["path"]
        self.pattern = re.compile(options.get("fileNumberPattern", r"(\d+)\.txt$"))

    def _files(self) -> dict[str, int]:
        found = {}
        for dirpath, _, names in os.walk(self.root):
            for name in names:
                full = os.path.join(dirpath, name)
                m = self.pattern.search(full)
                if m and not name.startswith((".", "_")):
                    found[full] = int(m.group(1))
        return found

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {path: _complete_end(path, os.path.getsize(path), 0) for path in sorted(self._files())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        files = self._files()
        parts = []
        for path, size in end.items():
            begin, stop = int(start.get(path, 0)), int(size)
            if stop > begin:
                parts.append(_Range(path, files.get(path, -1), begin, stop))
        return parts

    def read(self, partition: _Range):
        with open(partition.path, "rb") as fh:
            fh.seek(partition.start)
            data = fh.read(partition.end - partition.start)
        pos = partition.start
        for raw in data.split(b"\n")[:-1]:
            yield (partition.file_no, pos, f"{partition.file_no}:{raw.decode('utf-8', errors='replace')}")
            pos += len(raw) + 1

    def commit(self, end: dict) -> None:
        return None


class TailFilesSource(DataSource):
    """``spark.readStream.format("tail_files").option("path", dir)``."""

    @classmethod
    def name(cls) -> str:
        return "tail_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return TailFilesReader(self.options)
