"""XLSX workbook builders and a minimal reference parser."""

import io
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows, shared=False):
    """Build a workbook with ``rows`` of strings and numbers in its first sheet. None omits a cell."""
    shared_strings, xml_rows = [], []
    for row_number, row in enumerate(rows, start=1):
        cells = []
        for column_letter, value in zip("ABCDEFGHIJKLMNOP", row):
            address = f'r="{column_letter}{row_number}"'
            if isinstance(value, str):
                runs = "".join(
                    f"<r><t>{escape(run)}</t></r>" for run in (value[:2], value[2:])
                )
                if shared:
                    cells.append(f'<c {address} t="s"><v>{len(shared_strings)}</v></c>')
                    shared_strings.append(f"<si>{runs}</si>")
                else:
                    cells.append(f'<c {address} t="inlineStr"><is>{runs}</is></c>')
            elif value is not None:
                cells.append(f"<c {address}><v>{value!r}</v></c>")
        xml_rows.append(f"<row>{''.join(cells)}</row>")
    return build_workbook_from_xml("".join(xml_rows), "".join(shared_strings))


def build_workbook_from_xml(sheet_data, shared_strings="", properties=""):
    """Build a workbook from XML. Its first sheet is deliberately second by file name and by ID."""

    def build_sheet_xml(content):
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'

    parts = {
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{properties}<sheets>
            <sheet name="Lines" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{PACKAGE_RELS_NS}">
            <Relationship Id="a" Type="{DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{DOCUMENT_RELS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            '<row><c r="A1"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(sheet_data),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def parse_workbook_records(content):
    """Parse the first sheet into string records using a DOM. Return None for a corrupt archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag):
        runs = node.getElementsByTagName(tag)
        return "".join(child.data for run in runs for child in run.childNodes)

    rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = (
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") == rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    records = []
    for row in find_elements("xl/" + target.removeprefix("/xl/"), "row"):
        record = []
        for cell in row.getElementsByTagName("c"):
            index = ord(cell.getAttribute("r")[0]) - ord("A")
            cell_type = cell.getAttribute("t")
            if cell_type:
                value = (
                    shared_strings[int(get_text(cell, "v"))]
                    if cell_type == "s"
                    else get_text(cell, "t")
                )
            elif records and records[0][index : index + 1] == ["InvoiceDate"]:
                seconds = round(float(get_text(cell, "v")) * 86_400)
                value = str(datetime(1899, 12, 30) + timedelta(seconds=seconds))
            else:
                number = float(get_text(cell, "v"))
                value = str(int(number) if number.is_integer() else number)
            if value:
                record += [""] * (index - len(record)) + [value]
        if record:
            records.append(record)
    return records
