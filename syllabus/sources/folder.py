"""A folder of files as a table: every file at any depth, whatever its name or size.

Spark's own file sources leave out empty files and names that start with ``_`` or
``.``.  The data source ``folder_listing`` lists all of them, one task per subfolder;
contents are then read by as many tasks as the bytes call for, however the files are
spread over the folders.  Folders are read through pyarrow's file systems, so ``root``
is a local path or an address like ``hdfs://...`` or ``s3://...``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from syllabus.schema import FILE_BLOBS_DDL
from syllabus.session import materialize

# Tasks that list folders side by side.
LISTING_TASKS = 128
# Bytes that one task reads, about, and bytes handed on at once.
TASK_BYTES = 128 << 20
BATCH_BYTES = 16 << 20

_LISTING = "path string, size_bytes bigint, modified_at timestamp"

# Lets the source run where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FolderPart(InputPartition):
    """Folders to list, with or without what lies in their subfolders."""

    folders: list[str]
    deep: bool


class FolderReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[FolderPart]:
        """Opens level after level until there are enough folders to list at once."""
        files, top = fs.FileSystem.from_uri(self.root)
        level, opened = [top], []
        while level and len(level) < LISTING_TASKS:
            opened += level
            level = [x.path for folder in level for x in files.get_file_info(fs.FileSelector(folder))
                     if x.type == fs.FileType.Directory]
        return [FolderPart(opened, False)] + [
            FolderPart(level[i::LISTING_TASKS], True) for i in range(min(len(level), LISTING_TASKS))]

    def read(self, part: FolderPart) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(self.root)
        for folder in part.folders:
            found = [x for x in files.get_file_info(fs.FileSelector(folder, recursive=part.deep))
                     if x.type == fs.FileType.File]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.path[len(top.rstrip("/")) + 1:] for x in found], pa.string()),
                 pa.array([x.size for x in found], pa.int64()),
                 pa.array([x.mtime for x in found], pa.timestamp("us", "UTC"))],
                ["path", "size_bytes", "modified_at"])


class FolderListing(DataSource):
    """``spark.read.format("folder_listing").load(root)``: path, size and time of every file."""

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return _LISTING

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"])


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: its path relative to it as stored, size and time."""
    spark.dataSource.register(FolderListing)
    return spark.read.format("folder_listing").load(root)


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with its bytes, in the columns of the linked-files table.

    The listing is written first; files are dealt to tasks by a hash of their path, so
    a folder that holds most of them is read by many tasks.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(root)
        for batch in batches:
            bodies, size, first = [], 0, 0
            for i, path in enumerate(batch.column("path").to_pylist()):
                with files.open_input_stream(f"{top.rstrip('/')}/{path}") as stream:
                    bodies.append(stream.read())
                size += len(bodies[-1])
                if size >= BATCH_BYTES or i + 1 == batch.num_rows:
                    rows = batch.slice(first, len(bodies))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("path"), pa.array(bodies, pa.binary()),
                         rows.column("size_bytes"), rows.column("modified_at")],
                        ["path", "content", "size_bytes", "modified_at"])
                    bodies, size, first = [], 0, i + 1

    listing = materialize(list_folder(spark, root))
    total = listing.agg(F.sum("size_bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return listing.repartition(tasks, "path").mapInArrow(read, FILE_BLOBS_DDL)
