"""Parse a workbook's first sheet into string records. This code runs on executors."""

import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from io import BytesIO
from xml.etree import ElementTree

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_MAX_COLUMNS = 16_384


class CorruptWorkbookError(Exception):
    """Raised when the content is not a complete, valid workbook."""


def read_first_sheet(content: bytes, date_column: str) -> list[list[str]]:
    """Return the first sheet's non-empty rows, header first. Missing cells become empty strings.

    Numbers in ``date_column`` are Excel serial dates and are formatted as ``yyyy-MM-dd HH:mm:ss``.
    """
    try:
        with zipfile.ZipFile(BytesIO(content)) as archive:
            workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
            epoch = _epoch(workbook)
            records, date_index = [], None
            for cells in _first_sheet_rows(archive, workbook):
                if isinstance(cells.get(date_index), Decimal):
                    cells[date_index] = _serial_to_timestamp(cells[date_index], epoch)
                records.append(
                    [_as_text(cells.get(index, "")) for index in range(max(cells) + 1)]
                )
                if len(records) == 1 and date_column in records[0]:
                    date_index = records[0].index(date_column)
            return records
    except _CORRUPT_WORKBOOK_ERRORS as exc:
        raise CorruptWorkbookError(f"broken workbook: {exc}") from exc


def _first_sheet_rows(archive, workbook) -> Iterator[dict[int, str | Decimal]]:
    part_paths, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part_path = posixpath.normpath(
            posixpath.join("xl", rel.attrib["Target"])
        ).lstrip("/")
        part_paths[rel.attrib["Id"]] = part_path
        if (
            rel.attrib["Type"].endswith("/sharedStrings")
            and part_path in archive.namelist()
        ):
            shared_strings = [
                _join_text_runs(item)
                for item in _iter_elements(archive, part_path, "si")
            ]
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))

    for row in _iter_elements(archive, part_paths[rel_id], "row"):
        cells, index = {}, -1
        for cell in row:
            index = _column_index(cell.attrib["r"]) if "r" in cell.attrib else index + 1
            if (value := _cell_value(cell, shared_strings)) != "":
                cells[index] = value
        if cells:
            yield cells


def _iter_elements(archive, part_path: str, tag: str) -> Iterator[ElementTree.Element]:
    """Yield an XML part's ``tag`` elements, clearing each after use to limit memory usage."""
    suffix = "}" + tag
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _cell_value(cell, shared_strings: list[str]) -> str | Decimal:
    namespace = cell.tag.removesuffix("c")
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_join_text_runs, cell.findall(f"{namespace}is")))
    value = cell.findtext(f"{namespace}v")
    if not value:
        return ""
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return str(value == "1")
    if cell_type == "d":
        return (
            datetime.fromisoformat(value).replace(tzinfo=None).isoformat(" ", "seconds")
        )
    return Decimal(value) if cell_type == "n" else value


def _join_text_runs(item) -> str:
    """Concatenate a string item's text runs, excluding phonetic hints."""
    runs = (run for run in item if not run.tag.endswith("}rPh"))
    text = "".join(
        node.text or "" for run in runs for node in run.iter() if node.tag[-2:] == "}t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {cell_ref}")
    return column_number - 1


def _epoch(workbook) -> datetime:
    flags = (
        properties.get("date1904") for properties in workbook.findall("{*}workbookPr")
    )
    return (
        datetime(1904, 1, 1)
        if {"1", "true"}.intersection(flags)
        else datetime(1899, 12, 30)
    )


def _serial_to_timestamp(serial: Decimal, epoch: datetime) -> str | Decimal:
    """Format an Excel serial date to the nearest second, or return it unchanged if out of range."""
    try:
        return (epoch + timedelta(seconds=round(serial * 86_400))).isoformat(" ")
    except (OverflowError, ValueError):
        return serial


def _as_text(value: str | Decimal) -> str:
    if isinstance(value, str):
        return value
    is_integer = (
        value.is_finite()
        and value.adjusted() < 309
        and value == value.to_integral_value()
    )
    return str(int(value)) if is_integer else repr(float(value))
