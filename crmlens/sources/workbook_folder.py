"""A folder of spreadsheets as a Spark data source, written by whole exports.

After ``spark.dataSource.register(WorkbookFolder)``::

    df.write.format("workbooks").mode("append").save(folder)
    spark.read.format("workbooks").schema(schema).load(folder)

Tasks write their rows, as they arrive, to ``.xlsx`` files in a hidden folder.  When all
have ended, the files appear under their export's name by one rename; when one
fails, the hidden folder is removed.  So readers see finished exports only, even
if the driver is lost half way.  The folder must be mounted by all executors.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from crmlens.session import local_path
from crmlens.sources.workbooks import SHEET_ROW_LIMIT, sheet_batches, write_xlsx

#: Names of folders that readers pass over begin like this.
HIDDEN = "_"


@dataclass
class Workbook(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class FolderReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema = folder, schema

    def partitions(self) -> list[Workbook]:
        found = []
        for place, folders, names in os.walk(self.folder):
            folders[:] = [f for f in folders if not f.startswith((HIDDEN, "."))]
            found += [Workbook(os.path.join(place, name)) for name in names if name.lower().endswith((".xlsx", ".ods"))]
        return found

    def read(self, partition: Workbook | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:  # an empty folder is read as no partition
            with open(partition.path, "rb") as file:
                yield from sheet_batches(partition.path, file.read(), self.schema)


class ExportWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, columns: list[str], rows_per_file: int):
        self.folder, self.columns, self.rows_per_file = folder, columns, rows_per_file
        self.export = uuid.uuid4().hex
        self.unfinished = os.path.join(folder, f"{HIDDEN}unfinished-{self.export}")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        os.makedirs(self.unfinished, exist_ok=True)
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in iterator)
        names = []
        for first in rows:
            names.append(f"{uuid.uuid4().hex}.xlsx")
            with open(os.path.join(self.unfinished, names[-1]), "wb") as out:
                write_xlsx(out, self.columns, chain([first], islice(rows, self.rows_per_file - 1)))
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        """Show the files of the tasks that count; a task that ran twice may have left others."""
        names = [name for message in messages if message for name in message.names]
        if names:
            whole = os.path.join(self.unfinished, "whole")
            os.mkdir(whole)
            for name in names:
                os.rename(os.path.join(self.unfinished, name), os.path.join(whole, name))
            os.rename(whole, os.path.join(self.folder, f"export-{self.export}"))
        self._remove_unfinished()

    def abort(self, messages: list[Written | None]) -> None:
        self._remove_unfinished()

    def _remove_unfinished(self) -> None:
        shutil.rmtree(self.unfinished, ignore_errors=True)


class WorkbookFolder(DataSource):
    """Options: ``path``, and ``rowsPerFile`` below the limit of a sheet."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def _folder(self) -> str:
        folder = local_path(self.options["path"])
        if folder is None:
            raise ValueError(f"{self.options['path']!r} is not a mounted path")
        return folder

    def reader(self, schema: StructType) -> FolderReader:
        return FolderReader(self._folder(), schema)

    def writer(self, schema: StructType, overwrite: bool) -> ExportWriter:
        if overwrite:
            raise ValueError("exports are added to the folder; use mode('append')")
        return ExportWriter(self._folder(), schema.fieldNames(), int(self.options.get("rowsPerFile", SHEET_ROW_LIMIT)))
