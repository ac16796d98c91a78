"""Reading the event tables, in batch or as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of ``<base_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the scan because callers only
    select what they use.
    """
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table as a streaming file source.

    The folder is watched with a file-name filter, so a table may be a single
    file or a folder of files that keeps growing.
    """
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def files_per_portion(spark: SparkSession, base_dir: str, name: str, portions: int) -> int:
    """``max_files`` for a stream that reads what a table has now in so many portions
    at most: each costs every key that it touches a turn, however few its rows."""
    return max(1, -(-len(data_files(spark, table_path(base_dir, name))) // portions))


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Ask the Hadoop file system (local, HDFS or object store) about a path."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The full paths of the files in a folder in order of name, without hidden
    ones and Spark's marks; of a single file, its own."""
    fs, hpath = _file_system(spark, path)
    found = [status.getPath() for status in fs.listStatus(hpath) if status.isFile()]
    return sorted(f.toString() for f in found if not f.getName().startswith((".", "_")))


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath
