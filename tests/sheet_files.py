"""Helpers for building approval files, plus reference parsers independent of batchwright."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

HEADERS = [
    "case.id",
    "machines_approved_for_engagement",
    "approved_machines_quantity",
    "all_time_machines",
]

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CSV_FIELD = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')


def make_csv_file(*lines: str) -> bytes:
    return "\n".join([",".join(HEADERS), *lines]).encode()


def make_text_row(*texts: str) -> str:
    cells = "".join(
        f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in texts
    )
    return f"<row>{cells}</row>"


def workbook(first_tab: str, shared_strings: str = "", second_tab: str = "") -> bytes:
    """Build an XLSX workbook with two tabs, storing the first as `sheet2.xml`."""

    def build_relationships_xml(**targets: tuple[str, str]) -> str:
        relationship_elements = "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f"<Relationships>{relationship_elements}</Relationships>"

    def build_worksheet_xml(row_elements: str) -> str:
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{row_elements}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": build_relationships_xml(
            main=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": build_worksheet_xml(second_tab),
        "xl/worksheets/sheet2.xml": build_worksheet_xml(first_tab),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook_grid(content: bytes) -> list[dict[int, str]]:
    """Parse the first tab into one dict per row, mapping column index to cell text."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node) -> str:
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        list(map(get_text, find_elements("sharedStrings.xml", "si")))
        if has_shared_strings
        else []
    )
    grid = []
    for row in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "row"
    ):
        grid.append({})
        for index, cell in enumerate(row.childNodes):
            column = (
                ord(cell.getAttribute("r")[0]) - ord("A")
                if cell.hasAttribute("r")
                else index
            )
            text = get_text(cell)
            grid[-1][column] = (
                shared_strings[int(text)] if cell.getAttribute("t") == "s" else text
            )
    return grid


def csv_grid(content: bytes) -> list[dict[int, str]]:
    grid = [{}]
    for quoted, unquoted, delimiter in _CSV_FIELD.findall(content.decode("utf-8-sig")):
        grid[-1][len(grid[-1])] = quoted.replace('""', '"') or unquoted
        if delimiter != ",":
            grid.append({})
    return grid


def decode(file_name: str, content: bytes) -> tuple[str, list[tuple]]:
    """Return a file's parse status and its rows as (key, years, quantity, total, has_invalid_count)."""
    parser = {"xlsx": workbook_grid, "csv": csv_grid}.get(
        file_name.lower().rsplit(".")[-1]
    )
    if parser is None:
        return "unsupported", []
    try:
        header, *data_rows = parser(content)
    except (zipfile.BadZipFile, UnicodeDecodeError):
        return "unreadable", []
    if not set(HEADERS) <= set(header.values()):
        return "bad_header", []
    column_indices = [
        min(column for column, text in header.items() if text == name)
        for name in HEADERS
    ]
    parsed_rows = []
    for cells in data_rows:
        key, years, *counts = values = [
            cells.get(column) or None for column in column_indices
        ]
        matches = [
            re.fullmatch(r"(-?[0-9]{1,18})(\.0)?", count or "") for count in counts
        ]
        has_invalid_count = any(
            count and not match for count, match in zip(counts, matches)
        )
        if any(values):
            parsed_rows.append(
                (
                    key,
                    years,
                    *[match and int(match[1]) for match in matches],
                    has_invalid_count,
                )
            )
    return ("ok" if parsed_rows else "empty"), parsed_rows
