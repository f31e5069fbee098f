"""Folders of .xlsx workbooks as a Spark data source, for batch jobs and streams.

Files are listed by the source itself, so every ``.xlsx`` file counts whatever its
name, in subfolders too.  Files are decoded one at a time, where their task runs.  Starting
a task takes longer than decoding a usual workbook, so in large folders several files share
one unless ``alone`` is set.  A file that cannot be opened or decoded gives a row with the error.

A stream hands out every file once.  The files found so far are kept as numbered
lists in the folder ``index``, and a list's number is the stream's offset, so a
restarted stream goes on where it stopped.  As with other file streams, put files
into the folder whole, by renaming them when they are complete.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from assay_spark.sources.xlsx import CELL_SCHEMA, decoded_batches, open_storage

MAX_PARTITIONS = 10_000
# Folders with more files than this put up to FILES_TOGETHER of them into a partition.
FEW_FILES = 200
FILES_TOGETHER = 64


@dataclass
class SomeFiles(InputPartition):
    """Files of one partition, named from the folder on."""

    names: list[str]


def list_workbooks(folder: str) -> list[str]:
    """The names of all .xlsx files, from the folder on, in order."""
    storage, root = open_storage(folder)
    found = storage.get_file_info(FileSelector(root, recursive=True))
    return sorted(posixpath.relpath(f.path, root) for f in found if f.type == FileType.File and f.path.lower().endswith(".xlsx"))


def deal(names: list[str], alone: bool = False) -> list[SomeFiles]:
    wanted = len(names) if alone else max(FEW_FILES, -(-len(names) // FILES_TOGETHER))
    parts = min(len(names), wanted, MAX_PARTITIONS)
    return [SomeFiles(names[i::parts]) for i in range(parts)]


class CellReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.folder, self.alone = options["path"], options.get("alone") == "true"

    def partitions(self) -> list[SomeFiles]:
        return deal(list_workbooks(self.folder), self.alone)

    def read(self, partition: SomeFiles | None) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(self.folder)
        for name in partition.names if partition else []:
            yield from decoded_batches(posixpath.join(self.folder, name), lambda: storage.open_input_stream(posixpath.join(root, name)).read())


class CellStreamReader(CellReader, DataSourceStreamReader):
    """Offsets are ``{"lists": n}``: the first n lists of the index are taken."""

    def __init__(self, options: dict[str, str]) -> None:
        super().__init__(options)
        self.index, self.root = open_storage(options["index"])
        self.index.create_dir(self.root)
        self.seen: set[str] = set()
        self.lists = 0

    def _list(self, number: int) -> list[str]:
        with self.index.open_input_stream(posixpath.join(self.root, f"{number:09d}.json")) as file:
            return json.loads(file.read())

    def initialOffset(self) -> dict:
        return {"lists": 0}

    def latestOffset(self) -> dict:
        held = sum(f.path.endswith(".json") for f in self.index.get_file_info(FileSelector(self.root)))
        for number in range(self.lists, held):
            self.seen.update(self._list(number))
        new = [name for name in list_workbooks(self.folder) if name not in self.seen]
        if new:
            path = posixpath.join(self.root, f"{held:09d}")
            with self.index.open_output_stream(f"{path}.part") as file:
                file.write(json.dumps(new).encode())
            self.index.move(f"{path}.part", f"{path}.json")  # a list appears whole or not at all
            self.seen.update(new)
        self.lists = held + bool(new)
        return {"lists": self.lists}

    def partitions(self, start: dict, end: dict) -> list[SomeFiles]:
        return deal([name for number in range(start["lists"], end["lists"]) for name in self._list(number)], self.alone)


class WorkbookCells(DataSource):
    """``format("workbook_cells")``: the cells of all workbooks of a folder."""

    @classmethod
    def name(cls) -> str:
        return "workbook_cells"

    def schema(self) -> str:
        return CELL_SCHEMA

    def reader(self, schema) -> CellReader:
        return CellReader(self.options)

    def streamReader(self, schema) -> CellStreamReader:
        return CellStreamReader(self.options)


def read_workbook_folder(spark: SparkSession, folder: str, alone: bool = False) -> DataFrame:
    """The cells of every ``.xlsx`` file of a folder; each file ends with a row without a
    sheet, which holds its error, if any.  ``alone`` gives each file a task of its own."""
    spark.dataSource.register(WorkbookCells)
    return spark.read.format("workbook_cells").option("alone", alone).load(folder)


def stream_workbook_folder(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """The same rows as a stream of the files that arrive; ``index`` keeps its list of files."""
    spark.dataSource.register(WorkbookCells)
    return spark.readStream.format("workbook_cells").option("index", index).load(folder)
