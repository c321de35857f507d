"""XLSX builder and reader for tests, implemented independently of the library code."""

import io
import re
import zipfile
from collections.abc import Sequence
from xml.dom import minidom
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _build_relationships_xml(*targets: tuple[str, str]) -> str:
    entries = "".join(
        f'<Relationship Id="id{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'


def zip_workbook(rows_xml: str, strings_xml: str = "", second_tab: str = "b") -> bytes:
    """Package raw XML as a workbook with its first tab in sheet2.xml and a dummy in sheet1.xml."""
    dummy_rows_xml = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>decoy</t></is></c></row>'
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="结果" sheetId="2" r:id="id1"/>'
            f'<sheet name="{second_tab}" sheetId="1" r:id="id0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    for sheet_number, rows in enumerate([dummy_rows_xml, rows_xml], 1):
        sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_number}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(sheet: Sequence[Sequence], strings: str = "shared") -> bytes:
    """Build a workbook from Python values with ``shared``, ``inline`` or rich (``runs``) text."""
    shared_strings = []

    def build_text_xml(text: str) -> str:
        encoded = re.sub(
            r"[\x00-\x08\x0b-\x1f]|_(?=x)", lambda m: f"_x{ord(m[0]):04X}_", text
        )
        return f'<t xml:space="preserve">{escape(encoded)}</t>'

    def build_cell_xml(address: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if strings == "inline":
            return (
                f'<c r="{address}" t="inlineStr"><is>{build_text_xml(value)}</is></c>'
            )
        runs = f"<r><rPr><b/></rPr>{build_text_xml(value[:1])}</r><r>{build_text_xml(value[1:])}</r>"
        shared_strings.append(
            f"<si>{runs if strings == 'runs' else build_text_xml(value)}</si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = "".join(
        f'<row r="{n}">{"".join(build_cell_xml(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row))}</row>'
        for n, row in enumerate(sheet, 1)
    )
    return zip_workbook(rows_xml, "".join(shared_strings))


def read_sheet(content: bytes, tab: int = 0) -> list[list]:
    """Read a sheet as a grid of Python values, padded with ``None``."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def read_text(node, tag: str = "t") -> str:
        joined = "".join(
            n.data for t in node.getElementsByTagName(tag) for n in t.childNodes
        )
        return re.sub(
            "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), joined
        )

    rel_id = find_elements("xl/workbook.xml", "sheet")[tab].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = [
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") == rel_id
    ]
    shared_strings = [
        read_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    readers = {
        "s": lambda cell: shared_strings[int(read_text(cell, "v"))],
        "inlineStr": read_text,
        "b": lambda cell: read_text(cell, "v") == "1",
    }

    def read_number(cell) -> int | float:
        raw_value = read_text(cell, "v")
        return int(raw_value) if raw_value.lstrip("-").isdigit() else float(raw_value)

    grid = []
    for row in find_elements("xl/" + target.removeprefix("/xl/"), "row"):
        grid += [
            {} for _ in range(int(row.getAttribute("r") or len(grid) + 1) - len(grid))
        ]
        for cell in row.getElementsByTagName("c"):
            address = cell.getAttribute("r")
            col_index = ord(address[0]) - 65 if address else len(grid[-1])
            grid[-1][col_index] = readers.get(cell.getAttribute("t"), read_number)(cell)
    width = max((max(row, default=-1) for row in grid), default=-1) + 1
    return [[row.get(col_index) for col_index in range(width)] for row in grid]
