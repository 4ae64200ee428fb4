"""Reader that loads XLSX workbooks as rows of string cells.

Workbooks are zip archives and are not splittable, so each is read by a single task. The format
limits a sheet to about a million rows.
"""

import io
import re
import sys
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000
_ROW_SCHEMA = pa.schema(
    {"sheet": pa.string(), "row_no": pa.int64(), "cells": pa.list_(pa.string())}
)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read every sheet of the folder's workbooks into ``sheet_id``, ``row_no`` and ``cells``.

    Cells hold the stored value as a string, without number formatting. Empty cells are null.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    )
    sheet_rows = files_df.select("path", "content").mapInArrow(
        _parse_workbook_batches, "sheet string, row_no bigint, cells array<string>"
    )
    return sheet_rows.select(xxhash64("sheet").alias("sheet_id"), "row_no", "cells")


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for file in batch.to_pylist()
        for row in _iter_workbook_rows(**file)
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _ROW_SCHEMA)


def _iter_workbook_rows(path: str, content: bytes) -> Iterator[dict]:
    with ZipFile(io.BytesIO(content)) as workbook:
        shared_strings = [
            _extract_text(item)
            for item in _iter_xml_elements(workbook, "xl/sharedStrings.xml", "si")
        ]
        for sheet in filter(
            re.compile(r"xl/worksheets/[^/]+\.xml").fullmatch, workbook.namelist()
        ):
            row_no = 0
            for row in _iter_xml_elements(workbook, sheet, "row"):
                row_no = int(row.get("r", row_no + 1))
                yield {
                    "sheet": f"{path}/{sheet}",
                    "row_no": row_no,
                    "cells": _parse_cells(row, shared_strings),
                }


def _iter_xml_elements(
    workbook: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    if part in workbook.namelist():
        for _, element in ElementTree.iterparse(workbook.open(part)):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> list[str | None]:
    cells = []
    for cell in row.iterfind("{*}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        column_no = sum(
            (ord(letter) - 64) * 26**n for n, letter in enumerate(reversed(letters))
        )
        cells += [None] * (column_no - 1 - len(cells))
        value = cell.findtext("{*}v") or _extract_text(cell) or None
        cells.append(
            shared_strings[int(value)] if value and cell.get("t") == "s" else value
        )
    return cells


def _extract_text(element: ElementTree.Element) -> str:
    return "".join(node.text or "" for node in element.iterfind(".//{*}t"))
