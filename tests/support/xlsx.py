"""An independent XLSX writer and reader, so bugs in the library's pair cannot mask each other."""

import datetime as dt
import functools
import io
import re
import zipfile
from xml.etree import ElementTree
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_xlsx_package(
    sheets: dict[str, str], strings: str = "", styles: str = "", props: str = ""
) -> bytes:
    """Build an XLSX file from raw XML for the sheet rows, shared strings and styles."""
    relationships = [("worksheet", f"/xl/tabs/{n}.xml") for n in range(len(sheets))]
    relationships += [("sharedStrings", "strings.xml"), ("styles", "styles.xml")]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="id{n}"/>' for n, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{props}<sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/strings.xml": f"<sst {_MAIN_XMLNS}>{strings}</sst>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{styles}</styleSheet>",
    }
    for n, rows in enumerate(sheets.values()):
        parts[f"xl/tabs/{n}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build a workbook of inline string cells. None produces an empty cell."""

    def render_cell(value) -> str:
        cell_xml = f'<c t="inlineStr"><is><t>{escape(str(value))}</t></is></c>'
        return "<c/>" if value is None else cell_xml

    def render_sheet(rows: list[list]) -> str:
        return "".join(
            f"<row>{''.join(map(render_cell, cells))}</row>" for cells in rows
        )

    return build_xlsx_package(
        {name: render_sheet(rows) for name, rows in sheets.items()}
    )


@functools.cache
def read_workbook(content: bytes) -> dict[str, dict[int, list]] | None:
    """Return each sheet's non-empty rows by row number, or None if `content` is not a ZIP file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, path: str) -> list[ElementTree.Element]:
        if part not in archive.namelist():
            return []
        return ElementTree.fromstring(archive.read(part)).findall(f".//{{*}}{path}")

    strings = [
        "".join(item.itertext()) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    custom_formats = find_elements("xl/styles.xml", "numFmt")
    date_formats = {
        "14",
        *(f.get("numFmtId") for f in custom_formats if "yy" in f.get("formatCode")),
    }
    styles = enumerate(find_elements("xl/styles.xml", "cellXfs/*"))
    date_styles = {
        str(index) for index, style in styles if style.get("numFmtId") in date_formats
    }
    targets = {
        rel.get("Id"): "xl/" + rel.get("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    workbook = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = workbook[sheet.get("name")] = {}
        for cell in filter(
            len,
            find_elements(targets[sheet.get(f"{{{_RELATIONSHIPS_NAMESPACE}}}id")], "c"),
        ):
            letters, row_no = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r")).groups()
            column = sum((ord(c) - 64) * 26**n for n, c in enumerate(reversed(letters)))
            cells = rows.setdefault(int(row_no), [])
            cells += [None] * (column - 1 - len(cells)) + [
                _serialize_cell_value(cell, strings, date_styles)
            ]
    return workbook


def _serialize_cell_value(
    cell: ElementTree.Element, strings: list[str], date_styles: set[str]
) -> str:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(cell.itertext())
    if cell_type == "s":
        return strings[int(raw_value)]
    if cell_type == "n" and cell.get("s") in date_styles:
        return str(dt.date(1899, 12, 30) + dt.timedelta(int(float(raw_value))))
    return raw_value


def _build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    entries_xml = "".join(
        f'<Relationship Id="id{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{entries_xml}</Relationships>"
