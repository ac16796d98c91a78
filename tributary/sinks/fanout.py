"""One input, several writers with open / process / close hooks."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row


class RowWriter:
    """Writer hooks, called in each task: ``open`` once (False skips the
    partition), ``process`` per row, ``close`` once with the error if any."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row: Row) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        return None


class JsonLinesWriter(RowWriter):
    """Writes rows as JSON lines, one file per batch and partition. The
    file is written under a temporary name and renamed when the task ends
    well; a retried task replaces the same file, so retries add no rows."""

    def __init__(self, folder: str):
        self.folder = folder
        self._fh = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        os.makedirs(self.folder, exist_ok=True)
        name = f"part-{epoch_id:06d}-{partition_id:05d}.jsonl"
        self._tmp = os.path.join(self.folder, f".{name}.{uuid.uuid4().hex[:8]}")
        self._final = os.path.join(self.folder, name)
        self._fh = open(self._tmp, "w", encoding="utf-8")
        return True

    def process(self, row: Row) -> None:
        self._fh.write(json.dumps(row.asDict(), default=str) + "\n")

    def close(self, error: BaseException | None) -> None:
        if self._fh is not None:
            self._fh.close()
            if error is None:
                os.replace(self._tmp, self._final)


def _drive(make: Callable[[], RowWriter], rows: Iterable[Row], partition_id: int, epoch_id: int) -> None:
    writer = make()
    error = None
    try:
        if writer.open(partition_id, epoch_id):
            for r in rows:
                writer.process(r)
    except BaseException as exc:
        error = exc
        raise
    finally:
        writer.close(error)


def fan_out(batch: DataFrame, batch_id: int, writers: list[Callable[[], RowWriter]]) -> None:
    """Deliver every row of a micro-batch to each writer. The batch is
    computed once and kept (memory, spilling to disk) while the writers run."""
    from tributary.session import ship_package

    ship_package(batch.sparkSession)
    kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for make in writers:

            def run(rows, make=make):
                from pyspark import TaskContext

                _drive(make, rows, TaskContext.get().partitionId(), batch_id)

            kept.foreachPartition(run)
    finally:
        kept.unpersist()
