"""Helpers for building synthetic Excel workbooks from rows of Python values."""

from collections.abc import Sequence
from io import BytesIO
from math import ceil
from struct import pack
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

from shelfpulse.schemas import SALE_HEADINGS

HEADERS = list(SALE_HEADINGS)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_END, _FREE = 0xFFFFFFFE, 0xFFFFFFFF


class RawCellXml(str):
    """Raw XML that follows a cell's reference attribute, such as ``t="b"><v>1</v>``."""


def build_xlsx(
    rows: Sequence[Sequence], shared_strings: Sequence[str] = (), date1904: bool = False
) -> bytes:
    """Build an XLSX workbook with ``rows`` in the first sheet, which is stored after the second in the archive."""
    rows_xml = "".join(
        f'<row r="{row_number}">{"".join(_build_cell_xml(row_number, *cell) for cell in enumerate(row))}</row>'
        for row_number, row in enumerate(rows, start=1)
    )
    parts = {
        "_rels/.rels": _links(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
            <workbookPr date1904="{int(date1904)}"/>
            <sheets><sheet name="Vendas" r:id="sales"/><sheet name="Notas" r:id="notes"/></sheets>
            </workbook>""",
        "xl/_rels/workbook.xml.rels": _links(
            notes=("worksheet", "worksheets/sheet1.xml"),
            sales=("worksheet", "/xl/worksheets/sheet2.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _build_sheet_xml(
            f'<row r="1">{_build_cell_xml(1, 0, "NOTAS")}</row>'
        ),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": (
            f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{entry}</si>" for entry in shared_strings)}</sst>'
        ),
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, part_xml in parts.items():
            archive.writestr(path, part_xml)
    return buffer.getvalue()


def _links(**targets: tuple[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in targets.items()
    )
    return f"<Relationships>{relationships_xml}</Relationships>"


def _build_sheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _build_cell_xml(row_number: int, column_index: int, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, RawCellXml):
        xml_fragment = value
    elif isinstance(value, str):
        xml_fragment = (
            f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
        )
    else:
        xml_fragment = f"><v>{value}</v>"
    return f'<c r="{chr(ord("A") + column_index)}{row_number}" {xml_fragment}</c>'


def build_xls_record(
    record_type: int, struct_format: str = "", *values: object, tail: bytes = b""
) -> bytes:
    """Build a single BIFF record for an XLS file."""
    payload = pack(f"<{struct_format}", *values) + tail
    return pack("<HH", record_type, len(payload)) + payload
