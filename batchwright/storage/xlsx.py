"""Read and write values-only XLSX workbooks on executors; Spark has no XLSX data source."""

import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.etree import ElementTree

# Exceptions raised when reading a truncated, non-XLSX, encrypted or malformed file.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Namespaces and static parts that Office Open XML requires for a single-worksheet workbook.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_WORKSHEET_PART = "xl/worksheets/sheet1.xml"
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/{_WORKSHEET_PART}" ContentType="{_MEDIA_TYPE}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1" '
        f'Type="{_DOCUMENT_RELS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1" '
        f'Type="{_DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}

# Escapes such as `_x000D_` encode characters that XML cannot represent. Surrogate code points
# are excluded because they are not valid characters on their own.
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_COLUMN_LETTERS = re.compile(r"[A-Z]{1,3}")
# Not every spreadsheet application supports ZIP64, so use it only for worksheets that need it.
_ZIP64_THRESHOLD_BYTES = 2_000_000_000


def write_workbook(file: BinaryIO, row_elements: Iterable[bytes], n_bytes: int) -> None:
    """Stream serialized `<row>` elements, `n_bytes` in total, into a single-worksheet workbook."""
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, content in _STATIC_PARTS.items():
            with archive.open(name, "w") as part:
                part.write(f"{_XML_DECLARATION}{content}".encode())
        with archive.open(
            _WORKSHEET_PART, "w", force_zip64=n_bytes > _ZIP64_THRESHOLD_BYTES
        ) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
            )
            sheet.writelines(row_elements)
            sheet.write(b"</sheetData></worksheet>")


def read_workbook(file: BinaryIO) -> Iterator[list[str]]:
    """Yield the first worksheet's rows as raw cell text, with empty strings for missing cells."""
    with zipfile.ZipFile(file) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        sheet_rel_id = [
            value for name, value in first_sheet.items() if name.endswith("}id")
        ][0]
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = [
                _parse_string_item(item)
                for item in _iter_elements(archive, parts["sharedStrings"], "si")
            ]
        for row_index, row in enumerate(
            _iter_elements(archive, parts[sheet_rel_id], "row")
        ):
            if row_index == 0 and row.get("r", "1") != "1":
                yield []
            yield _parse_cells(row, shared_strings)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[ElementTree.Element]:
    suffix = f"}}{tag_name}"
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_cells(row: ElementTree.Element, shared_strings: list[str]) -> list[str]:
    cells: list[str] = []
    for cell in row:
        cells.extend([""] * (_parse_column_number(cell.get("r", "")) - 1 - len(cells)))
        namespace = cell.tag.removesuffix("c")
        value = cell.findtext(f"{namespace}v", "")
        if cell.get("t") == "inlineStr":
            value = "".join(map(_parse_string_item, cell.findall(f"{namespace}is")))
        elif cell.get("t") == "s" and value:
            value = shared_strings[int(value)]
        cells.append(value)
    return cells


def _parse_column_number(cell_ref: str) -> int:
    letters = _COLUMN_LETTERS.match(cell_ref)
    number = 0
    for letter in letters[0] if letters else "":
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_string_item(item: ElementTree.Element) -> str:
    """Extract plain or rich text, ignoring the phonetic runs added by Japanese input methods."""
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = [item, *item.findall(f"{namespace}r")]
    text = "".join(run.findtext(f"{namespace}t", "") for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
