import io
import zipfile

from opsflow.sinks.workbooks import serialize_workbook
from opsflow.sources.workbooks import read_sheet, read_sheet_rows
from tests.support import collect_sorted_rows, table

HANDWRITTEN_PARTS = {
    "xl/workbook.xml": """<workbook xmlns="urn:main" xmlns:r="urn:links"><sheets>
        <sheet name="Notes" r:id="first"/><sheet name="Sheet1" r:id="second"/>
        </sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": """<Relationships>
        <Relationship Id="first" Type="x/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="second" Type="x/worksheet" Target="/xl/worksheets/other.xml"/>
        <Relationship Id="third" Type="x/sharedStrings" Target="strings.xml"/></Relationships>""",
    "xl/strings.xml": """<sst xmlns="urn:main"><si><t>Name</t></si>
        <si><r><t>ri</t></r><r><rPr/><t>ch </t></r><rPh><t>hint</t></rPh></si></sst>""",
    "xl/worksheets/other.xml": """<worksheet xmlns="urn:main"><sheetData>
        <row r="1"><c r="A1" t="s"><v>0</v></c></row>
        <row r="2"><c r="A2"/></row>
        <row r="4"><c r="B4" t="s"><v>1</v></c><c><f>A1</f><v>204</v></c></row>
        <row><c t="inlineStr"><is><t>inline</t></is></c></row></sheetData></worksheet>""",
}


def make_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def test_reads_sheet_by_name_and_preserves_cell_positions():
    expected = {1: ["Name"], 4: [None, "rich ", "204"], 5: ["inline"]}
    assert read_sheet(make_archive(HANDWRITTEN_PARTS), "Sheet1") == ("ok", expected)
    assert read_sheet(make_archive(HANDWRITTEN_PARTS), "sheet1") == ("no_sheet", {})


def test_workbook_round_trip():
    wide_row = [f"<{i}> & \r\n é" for i in range(30)]
    workbook = serialize_workbook([["a", None, " b "], wide_row])
    assert read_sheet(workbook, "Sheet1") == (
        "ok",
        {1: ["a", None, " b "], 2: wide_row},
    )


def test_corrupt_workbooks_return_only_a_status_row(spark):
    # These files are deliberately corrupted for the test.
    truncated_sheet = HANDWRITTEN_PARTS["xl/worksheets/other.xml"][:-20]
    corrupt_files = [
        None,
        b"",
        serialize_workbook([["a"]])[:200],
        make_archive({"readme.txt": "no workbook"}),
        make_archive({**HANDWRITTEN_PARTS, "xl/worksheets/other.xml": truncated_sheet}),
    ]
    files_df = table(
        spark,
        "id int, file binary",
        list(enumerate([*corrupt_files, serialize_workbook([])])),
    )
    actual = collect_sorted_rows(
        read_sheet_rows(files_df, "file"), "id", "sheet_status", "row_no"
    )
    assert actual == [*((i, "unreadable", 1) for i in range(5)), (5, "ok", 1)]
