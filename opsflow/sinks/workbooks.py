"""Write single-sheet XLSX workbooks of text cells."""

import io
import re
import zipfile
from collections.abc import Iterable, Sequence
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

# Namespaces, content types and static parts of the Office Open XML format.
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        "</Types>"
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1" '
        f'Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1" '
        f'Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}
_INVALID_XML_CHARS = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")


def build_workbook_column(header: Sequence[str], rows: Column) -> Column:
    """Build a binary XLSX column from a header and an array of rows, each an array of strings."""

    def serialize_batch(sheets: pa.Array) -> pa.Array:
        return pa.array(
            [serialize_workbook([header, *sheet.as_py()]) for sheet in sheets],
            pa.binary(),
        )

    return arrow_udf(serialize_batch, BinaryType())(rows)


def serialize_workbook(rows: Iterable[Sequence[str | None]]) -> bytes:
    """Serialize rows to `Sheet1` of an XLSX workbook. The output bytes are deterministic."""
    rows_xml = "".join(
        _row_xml(row_no, row) for row_no, row in enumerate(rows, start=1)
    )
    sheet = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in {**_STATIC_PARTS, "xl/worksheets/sheet1.xml": sheet}.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _row_xml(row_no: int, values: Sequence[str | None]) -> str:
    cells = "".join(
        f'<c r="{_column_letters(column_index)}{row_no}" t="inlineStr">'
        f'<is><t xml:space="preserve">{_escape_xml_text(text)}</t></is></c>'
        for column_index, text in enumerate(values)
        if text
    )
    return f'<row r="{row_no}">{cells}</row>'


def _column_letters(column_index: int) -> str:
    quotient, remainder = divmod(column_index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _escape_xml_text(text: str) -> str:
    return _INVALID_XML_CHARS.sub(
        lambda match: f"_x{ord(match[0]):04X}_", escape(text, {"\r": "&#13;"})
    )
