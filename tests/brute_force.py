"""Row-by-row reference implementations shared by several test modules."""

import io
import zipfile
from collections import defaultdict
from operator import itemgetter
from xml.dom import minidom
from xml.parsers.expat import ExpatError


def rate_limit(requests: list[tuple], window) -> dict:
    """Return {id: (recent admission count, is admitted)} for (key, time, id, limit) tuples."""
    admitted, decisions = defaultdict(list), {}
    for key, time, request_id, limit in sorted(
        requests, key=lambda request: request[1:3]
    ):
        recent_count = sum(time - admitted_at < window for admitted_at in admitted[key])
        decisions[request_id] = (recent_count, recent_count < limit)
        if recent_count < limit:
            admitted[key].append(time)
    return decisions


def to_rate_limit_requests(log: list[dict]) -> list[tuple]:
    """Convert log rows to deduplicated request tuples for `rate_limit`."""
    get_request_key = itemgetter("client_ip", "requested_at", "request_id")
    return list(
        {
            (*get_request_key(row), 10 if row["endpoint"] == "token" else 100)
            for row in log
        }
    )


def read_sheet1(workbook: bytes | None) -> tuple[str, dict[int, list]]:
    """Return a workbook's status and non-empty `Sheet1` rows (columns A-Z) using a DOM parser."""

    def find_elements(part: str, tag: str) -> list:
        return minidom.parse(archive.open(f"xl/{part}")).getElementsByTagNameNS(
            "*", tag
        )

    def get_text(element, tag: str = "t") -> str:
        matches = element.getElementsByTagNameNS("*", tag)
        return "".join(node.data for match in matches for node in match.childNodes)

    try:
        archive = zipfile.ZipFile(io.BytesIO(workbook or b""))
        sheets = [
            dict(sheet.attributes.items())
            for sheet in find_elements("workbook.xml", "sheet")
        ]
        relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        parts = [
            targets[sheet["r:id"]] for sheet in sheets if sheet["name"] == "Sheet1"
        ]
        if not parts:
            return "no_sheet", {}
        has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
        shared_strings = (
            find_elements("sharedStrings.xml", "si") if has_shared_strings else []
        )
        cells = find_elements(parts[0].removeprefix("/xl/"), "c")
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return "unreadable", {}
    rows = {}
    for cell in cells:
        value = get_text(cell, "v") or get_text(cell)
        address = cell.getAttribute("r")
        if value := (
            get_text(shared_strings[int(value)])
            if cell.getAttribute("t") == "s"
            else value
        ):
            row = rows.setdefault(int(address[1:]), [])
            row += [*[None] * (ord(address[0]) - ord("A") - len(row)), value]
    return "ok", rows
