"""Read rows from XLSX workbooks. Only cell values are read, each workbook by a single task."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# XLSX format limits. They bound how much data one workbook can load into a task.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

Cells = list[str | None]

_SHEET_SCHEMA = (
    "sheet_status string, header array<string>, row_no int, cells array<string>"
)
_SHEET_ARROW_TYPES = {
    "sheet_status": pa.string(),
    "header": pa.list_(pa.string()),
    "row_no": pa.int32(),
    "cells": pa.list_(pa.string()),
}
_ROWS_PER_BATCH = 10_000
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_sheet_rows(
    df: DataFrame, content_col: str, sheet_name: str = "Sheet1"
) -> DataFrame:
    """Explode each workbook in `content_col` into the rows of the named sheet.

    `cells` holds a row's string values in column order, null where empty, and `header` holds those
    of row 1. Empty rows are dropped, except that row 1 is always emitted to report the workbook's
    `sheet_status`: 'ok', 'unreadable' or 'no_sheet'.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([content_col])
            rows = []
            for index, workbook in enumerate(batch[content_col]):
                status, sheet = read_sheet(workbook.as_py(), sheet_name)
                header = sheet.setdefault(1, [])
                rows += [(index, status, header, *row) for row in sheet.items()]
                if len(rows) >= _ROWS_PER_BATCH or index == len(batch) - 1:
                    yield _build_record_batch(passthrough, rows)
                    rows = []

    output_schema = StructType(
        [*df.drop(content_col).schema, *StructType.fromDDL(_SHEET_SCHEMA)]
    )
    return df.mapInArrow(parse_workbooks, output_schema)


def read_sheet(workbook: bytes | None, sheet_name: str) -> tuple[str, dict[int, Cells]]:
    """Return the parse status and the named sheet's non-empty rows, keyed by row number."""
    try:
        with zipfile.ZipFile(io.BytesIO(workbook or b"")) as archive:
            sheet_part, strings_part = _find_parts(archive, sheet_name)
            if sheet_part is None:
                return "no_sheet", {}
            shared_strings = []
            if strings_part in archive.namelist():
                shared_strings = [
                    _rich_text(item)
                    for item in _iter_elements(archive, strings_part, "si")
                ]
            return "ok", dict(
                _rows(_iter_elements(archive, sheet_part, "row"), shared_strings)
            )
    except _CORRUPT_WORKBOOK_ERRORS:
        return "unreadable", {}


def _build_record_batch(
    passthrough: pa.RecordBatch, rows: list[tuple]
) -> pa.RecordBatch:
    indices, *values = zip(*rows)
    columns = [
        pa.array(column, dtype)
        for column, dtype in zip(values, _SHEET_ARROW_TYPES.values())
    ]
    repeated = [column.take(pa.array(indices)) for column in passthrough.columns]
    return pa.RecordBatch.from_arrays(
        [*repeated, *columns], [*passthrough.column_names, *_SHEET_ARROW_TYPES]
    )


def _find_parts(archive: zipfile.ZipFile, sheet_name: str) -> tuple[str | None, str]:
    parts_by_id = {}
    strings_part = "xl/sharedStrings.xml"
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            strings_part = part
    for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        if sheet.get("name") == sheet_name:
            attributes = {_local_name(name): value for name, value in sheet.items()}
            return parts_by_id[attributes["id"]], strings_part
    return None, strings_part


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(name) and _local_name(element.tag) == name:
                yield element
                element.clear()


def _rows(
    rows: Iterator[ElementTree.Element], shared_strings: list[str]
) -> Iterator[tuple[int, Cells]]:
    row_no = 0
    for row in rows:
        row_no, column_no, values = int(row.get("r", row_no + 1)), 0, {}
        for cell in row:
            column_no = _column_no(cell.get("r", "")) or column_no + 1
            if text := _cell_text(cell, shared_strings):
                values[column_no] = text
        if not 1 <= row_no <= MAX_ROWS or max(values, default=0) > MAX_COLUMNS:
            raise ValueError("cell outside the sheet")
        if values:
            yield row_no, [values.get(number) for number in range(1, max(values) + 1)]


def _column_no(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + int(letter, 36) - 9
    return number


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        name = _local_name(child.tag)
        if name == "is":
            return _rich_text(child)
        if name == "v" and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _rich_text(element: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, skipping phonetic hints."""
    fragments = []
    for child in element:
        name = _local_name(child.tag)
        if name == "t":
            fragments.append(child.text or "")
        elif name == "r":
            fragments.append(_rich_text(child))
    return "".join(fragments)


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
