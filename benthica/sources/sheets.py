"""Submitted sample sheets, each a whole CSV file in one row of a table.

Files differ in column order, header spelling, quoting and line ends, so each is
taken apart by its own header. Spark deals the files out to tasks; a small
function reads the cells of one file.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.operators.cleaning import REQUIRED_COLUMNS

OPTIONAL_COLUMNS: tuple[str, ...] = ("env_temperature", "remarks")
SHEET_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS
# A quoted or a plain cell, and the comma, line end or end of text behind it.
_CELL = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|([^,\n]*?))(,|\r?\n|\Z)')
_SCHEMA = ("file_name string, received_at timestamp, record bigint, problem string, columns array<string>, "
           + ", ".join(f"{c} string" for c in SHEET_COLUMNS))


def csv_records(text: str) -> list[list[str]]:
    """The cells of every record of a CSV text; empty lines are no records."""
    records: list[list[str]] = []
    cells: list[str] = []
    for match in _CELL.finditer(text):
        quoted, plain, end = match.groups()
        if quoted is None and not plain and not cells and end != ",":
            continue
        cells.append(plain if quoted is None else quoted.replace('""', '"'))
        if end != ",":
            records.append(cells)
            cells = []
    return records


def _sheet_rows(text: str) -> list[tuple]:
    """One row per record after the header, or one that tells why the file is rejected."""
    records = csv_records(text)
    header = [cell.strip().lower() for cell in records[0]] if records else []
    place = {column: header.index(column) for column in SHEET_COLUMNS if column in header}
    lacking = next((c for c in REQUIRED_COLUMNS if c not in place), None)
    empty = (None,) * len(SHEET_COLUMNS)
    if lacking:
        return [(None, f"required column missing: {lacking}", None, *empty)]
    rows = []
    for number, cells in enumerate(records[1:], 1):
        if len(cells) > len(header):
            rows.append((number, "more cells than the header", list(place), *empty))
        else:
            found = (cells[place[c]] if c in place and place[c] < len(cells) else None for c in SHEET_COLUMNS)
            rows.append((number, None, list(place), *found))
    return rows


def read_sheets(sheets: DataFrame) -> DataFrame:
    """Every record of ``sheets`` (file_name, received_at, content) as text cells under the sheet's columns.

    ``columns`` names the columns its file has. A record with ``problem`` is
    rejected; one without a number stands for a whole file that lacks a required column.
    """
    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.list_(pa.string()), *[pa.string()] * len(SHEET_COLUMNS)]

    def read(batches):
        for batch in batches:
            for at, text in enumerate(batch["content"].to_pylist()):
                columns = list(zip(*_sheet_rows(text or "")))
                if columns:
                    file = batch.select(["file_name", "received_at"]).take(pa.array([at] * len(columns[0])))
                    yield pa.RecordBatch.from_arrays([*file.columns, *[pa.array(c, t) for c, t in zip(columns, types)]], names)

    return sheets.select("file_name", "received_at", "content").mapInArrow(read, _SCHEMA)


def rejected(rows: DataFrame) -> DataFrame:
    """The files and records that ``read_sheets`` rejects, with the reason."""
    return rows.where(F.col("problem").isNotNull()).select("file_name", "record", "problem")


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
