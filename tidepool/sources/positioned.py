"""A landed topic log as a stream that keeps a position in every topic partition.

Spark's file source remembers which files it has read, so a stream over it can only stop between files. This
source remembers the next offset of every partition, as a live topic does: a stream can stop anywhere in a
file, and a message that lands again later is not read again, without any de-duplicating state. It
expects that each partition's new messages land in the order of their offsets.

Files are read with Arrow, from any file system that it knows (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatch

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from tidepool.schemas import ENVELOPE
from tidepool.session import ship_package

#: Least and next offset of every topic partition, named ``topic/partition``.
Extents = dict[str, tuple[int, int]]


@dataclass
class RowGroup(InputPartition):
    """A row group of a file, and what to read of it: from and until offsets by topic partition."""

    path: str
    number: int
    wanted: Extents


class LogStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.root, self.names = options["path"], options["files"]
        self.until = json.loads(options.get("until", "{}"))
        self.groups: dict[str, list[Extents]] = {}

    def _look(self) -> None:
        """Take in files that are new in the folder."""
        system, base = _file_system(self.root)
        found = [f.path for f in system.get_file_info(fs.FileSelector(base, recursive=True)) if f.type == fs.FileType.File]
        for path in sorted(found):
            # A name may stand for a file or for a folder of part files.
            top, *below = path.removeprefix(base).lstrip("/").split("/")
            if path not in self.groups and fnmatch(top, self.names) and not any(part[0] in "._" for part in below):
                file = pq.ParquetFile(system.open_input_file(path))
                self.groups[path] = [_extents(file, k) for k in range(file.num_row_groups)]

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        self._look()
        ends: dict[str, int] = {}
        for held in (extents for groups in self.groups.values() for extents in groups):
            for name, (_, end) in held.items():
                ends[name] = max(end, ends.get(name, 0))
        return {name: min(end, self.until.get(name, end)) for name, end in sorted(ends.items())}

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        if not self.groups:
            self._look()
        parts = []
        for path, groups in self.groups.items():
            for number, held in enumerate(groups):
                wanted = {name: (start.get(name, 0), end[name]) for name, (least, after) in held.items()
                          if name in end and least < end[name] and after > start.get(name, 0)}
                if wanted:
                    parts.append(RowGroup(path, number, wanted))
        return parts

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(self.root)
        schema = to_arrow_schema(ENVELOPE)
        file = pq.ParquetFile(system.open_input_file(partition.path))
        for batch in file.iter_batches(row_groups=[partition.number], columns=schema.names):
            kept = pa.array([False] * len(batch))
            for name, (first, after) in partition.wanted.items():
                topic, _, number = name.rpartition("/")
                own = pc.and_(pc.equal(batch["topic"], topic), pc.equal(batch["partition"], int(number)))
                kept = pc.or_(kept, pc.and_(own, pc.and_(pc.greater_equal(batch["offset"], first), pc.less(batch["offset"], after))))
            yield from pa.Table.from_batches([batch]).filter(kept).select(schema.names).cast(schema).to_batches()


class LogSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "landed_log"

    def schema(self):
        return ENVELOPE

    def streamReader(self, schema) -> LogStreamReader:
        return LogStreamReader(dict(self.options))


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _extents(file: pq.ParquetFile, number: int) -> Extents:
    """The topic partitions of a row group: from the file's statistics, or from three columns where it mixes partitions."""
    group = file.metadata.row_group(number)
    columns = {group.column(k).path_in_schema: group.column(k).statistics for k in range(group.num_columns)}
    topic, partition, offset = (columns.get(name) for name in ("topic", "partition", "offset"))
    if all(s is not None and s.has_min_max for s in (topic, partition, offset)) and topic.min == topic.max and partition.min == partition.max:
        return {f"{topic.min}/{partition.min}": (offset.min, offset.max + 1)}
    rows = file.read_row_group(number, ["topic", "partition", "offset"])
    held = rows.group_by(["topic", "partition"]).aggregate([("offset", "min"), ("offset", "max")]).to_pylist()
    return {f"{r['topic']}/{r['partition']}": (r["offset_min"], r["offset_max"] + 1) for r in held}


def read_log_positions(spark: SparkSession, folder: str, table: str, until: dict[str, int] | None = None) -> DataFrame:
    """A landed topic log as a stream of envelope rows whose checkpoint holds the next offset of every partition.

    Files are selected as in ``sources.log.table_path``. ``until`` ends this run before given offsets, by ``topic/partition``; a later
    run on the same checkpoint goes on from there. Copies of a message can only occur within one micro-batch.
    """
    ship_package(spark)
    spark.dataSource.register(LogSource)
    return spark.readStream.format("landed_log").options(files=f"{table}*.parquet", until=json.dumps(until or {})).load(folder.rstrip("/"))
