"""Several outputs of one micro-batch that become visible together and once.

``foreachBatch`` repeats a batch after a failure, also one that had written
some of its outputs. Here every try writes under a name of its own, and the last
thing it does is to record that name. Readers see recorded tries only, and a
batch that is recorded is not done again. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.tables import path_exists

_PROGRESS = "batch long, attempt string, position long"


class BatchLog:
    """Outputs below ``root``. ``position`` is a number that each batch hands on to the next."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def progress(self) -> DataFrame:
        path = f"{self.root}/progress"
        return self.spark.read.schema(_PROGRESS).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], _PROGRESS)

    def last(self) -> tuple[int, int | None]:
        """The last recorded batch, -1 if there is none, and its position."""
        row = self.progress().orderBy(F.desc("batch")).first()
        return (row.batch, row.position) if row else (-1, None)

    def write(self, outputs: dict[str, DataFrame], batch_id: int, position: int | None) -> None:
        attempt = uuid.uuid4().hex
        for name, df in outputs.items():
            df.withColumns({"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)}).write.mode("append").parquet(f"{self.root}/{name}")
        self.spark.createDataFrame([(batch_id, attempt, position)], _PROGRESS).coalesce(1).write.mode("append").parquet(f"{self.root}/progress")

    def read(self, name: str, schema: str) -> DataFrame:
        """All recorded rows of an output. One row of progress a batch is few enough to send to every task."""
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, batch long, attempt string").parquet(path)
        return rows.join(F.broadcast(self.progress().select("batch", "attempt")), ["batch", "attempt"], "left_semi").drop("batch", "attempt")
