"""Decode delivered ``.xlsx`` files on the executors, one file at a time.

Spark has no reader for this format, so decompression and XML parsing run in Python. Later steps (headers,
validation, missing values) are shared with CSV and run in Spark; see ``casewright.sources.sheets``.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casewright.sources.sheets import (
    EMPTY_FILE_REASON,
    FILE_COLUMNS,
    RECORDS_PER_PART,
    SHEET_SCHEMA,
)

# IDs of the built-in XLSX number formats that display a date.
DATE_FORMAT_IDS = {14, 15, 16, 17, 22}
# Literal parts of a custom number format: quoted text, bracketed codes and escaped characters.
FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
# Maximum worksheet dimensions in the XLSX format.
MOST_ROWS, MOST_COLUMNS = 1_048_576, 16_384

PARTS_PER_BATCH = 100

Cells = list[str | None]


class _Workbook:
    """A minimal XLSX reader for the first sheet of a workbook."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        workbook_path = next(
            path
            for _, rel_type, path in self._links("")
            if rel_type == "officeDocument"
        )
        workbook = self._xml(workbook_path)
        relationships = self._links(workbook_path)
        self._ns = workbook.tag.removesuffix("workbook")
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        sheet_rel_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        self._sheet = next(
            path for rel_id, _, path in relationships if rel_id == sheet_rel_id
        )
        part_paths = {rel_type: path for _, rel_type, path in relationships}
        shared_strings = (
            self._xml(part_paths["sharedStrings"]).iterfind("{*}si")
            if "sharedStrings" in part_paths
            else ()
        )
        self._strings = [self._text(item) for item in shared_strings]
        self._date_styles = (
            _date_styles(self._xml(part_paths["styles"]))
            if "styles" in part_paths
            else set()
        )
        self._from_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )

    def _xml(self, path: str) -> Element:
        return ElementTree.fromstring(self._archive.read(path))

    def _links(self, path: str) -> list[tuple[str, str, str]]:
        """Return ``(id, type, target path)`` for each relationship of the given package part."""
        folder, name = posixpath.split(path)
        return [
            (
                rel.get("Id"),
                posixpath.basename(rel.get("Type")),
                posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
                    "/"
                ),
            )
            for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels"))
        ]

    def _text(self, item: Element) -> str:
        """Return the text of a plain or rich-text string, excluding phonetic hints."""
        return "".join(
            run.findtext(self._ns + "t", "")
            for run in (item, *item.findall(self._ns + "r"))
        )

    def _day(self, serial: str) -> str:
        try:
            days = int(float(serial))
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            epoch = (
                date(1904, 1, 1)
                if self._from_1904
                else date(1899, 12, 31 if days < 60 else 30)
            )
            return (epoch + timedelta(days)).isoformat()
        except (ValueError, OverflowError):
            return serial

    def _value(self, cell: Element) -> str | None:
        """Return the cell value as a string, '' for an error value, or None if the cell has no value."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._ns + "is")
            return None if item is None else self._text(item)
        raw = cell.findtext(self._ns + "v")
        if not raw:
            return None
        if cell_type == "s":
            return self._strings[int(raw)]
        if cell_type == "n":
            return self._day(raw) if cell.get("s", "0") in self._date_styles else raw
        return {
            "e": "",
            "b": "TRUE" if raw == "1" else "FALSE",
            "d": raw.partition("T")[0],
        }.get(cell_type, raw)

    def rows(self) -> Iterator[tuple[int, Cells]]:
        """Yield ``(row number, cells)`` for each non-empty row of the first sheet."""
        row_number, row_tag = 0, self._ns + "row"
        for _, row in ElementTree.iterparse(self._archive.open(self._sheet)):
            if row.tag != row_tag:
                continue
            previous_row_number = row_number
            row_number = int(row.get("r", row_number + 1))
            if not previous_row_number < row_number <= MOST_ROWS:
                raise ValueError(f"row {row_number} is out of place")
            column, values = -1, {}
            for cell in row.findall(self._ns + "c"):
                column = _column_index(cell.get("r")) if cell.get("r") else column + 1
                if (value := self._value(cell)) is not None:
                    values[column] = value
            row.clear()
            if values:
                yield row_number, [
                    values.get(column) for column in range(max(values) + 1)
                ]


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    if not 0 < index <= MOST_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return index - 1


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that use a date format."""
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.get("numFmtId"))] = (
            "d" in format_code or "y" in format_code
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _parse_sheet_parts(content: bytes | None, with_records: bool) -> Iterator[dict]:
    """Parse a workbook into sheet table rows. No records are yielded unless the whole file is readable."""
    if not content:
        yield {"part": 0, "fault": EMPTY_FILE_REASON}
        return
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if corrupt_entry := archive.testzip():
                raise zipfile.BadZipFile(f"{corrupt_entry} is damaged")
            rows = {
                row_number: cells
                for row_number, cells in _Workbook(archive).rows()
                if with_records or row_number == 1
            }
    except MemoryError:
        raise
    except Exception as error:
        yield {"part": 0, "fault": f"not an intact workbook: {error!a}"}
        return
    header = rows.pop(1, [])
    records = [
        {"row_no": row_number - 1, "cells": cells} for row_number, cells in rows.items()
    ]
    for part, start in enumerate(range(0, max(len(records), 1), RECORDS_PER_PART)):
        yield {
            "part": part,
            "header": header,
            "records": records[start : start + RECORDS_PER_PART],
        }


def decode_workbooks(files: DataFrame, with_records: bool = True) -> DataFrame:
    """Parse the first sheet (in tab order) of each delivered workbook into a sheet table.

    Numbers are returned as stored, or as ``yyyy-MM-dd`` if they have a date format. If ``with_records`` is false,
    the whole file is still validated, but only its header is kept.
    """
    schema = to_arrow_schema(StructType.fromDDL(SHEET_SCHEMA))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            file_metadata | part
            for batch in batches
            for file_metadata, content in zip(
                batch.select(FILE_COLUMNS).to_pylist(), batch["content"]
            )
            for part in _parse_sheet_parts(content.as_py(), with_records)
        )
        while chunk := list(islice(parts, PARTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return files.select(*FILE_COLUMNS, "content").mapInArrow(decode, SHEET_SCHEMA)
