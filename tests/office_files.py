"""Build small CSV, XLSX, DOCX, JSON and ZIP files in memory for round-trip tests."""

from __future__ import annotations

import io
import json
import zipfile
from xml.sax.saxutils import escape


def csv_bytes(rows: list[list[str | None]], delimiter: str = ",", encoding: str = "utf-8", crlf: bool = False) -> bytes:
    def field(v):
        if v is None:
            return ""
        if any(ch in v for ch in (delimiter, '"')) or v != v.strip("\r\n"):
            return '"' + v.replace('"', '""') + '"'
        return v

    end = "\r\n" if crlf else "\n"
    return end.join(delimiter.join(field(v) for v in r) for r in rows).encode(encoding) + end.encode()


def _col(j: int) -> str:
    s = ""
    j += 1
    while j:
        j, r = divmod(j - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx_bytes(sheets: list[dict[tuple[int, int], object]], shared: bool = False) -> bytes:
    """Sheets as {(row, col): value} with 0-based positions; strings inline or shared."""
    buf = io.BytesIO()
    strings: list[str] = []
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        sheet_el = "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
        z.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{sheet_el}</sheets></workbook>",
        )
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="ws"/>' for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, cells in enumerate(sheets):
            by_row: dict[int, list] = {}
            for (r, c), v in sorted(cells.items()):
                by_row.setdefault(r, []).append((c, v))
            rows = []
            for r, items in sorted(by_row.items()):
                cs = []
                for c, v in items:
                    ref = f"{_col(c)}{r + 1}"
                    if isinstance(v, (int, float)):
                        cs.append(f'<c r="{ref}"><v>{v}</v></c>')
                    elif shared:
                        strings.append(v)
                        cs.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                    else:
                        cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
                rows.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
            z.writestr(
                f"xl/worksheets/sheet{i + 1}.xml",
                '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                f'<sheetData>{"".join(rows)}</sheetData></worksheet>',
            )
        if shared:
            si = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml",
                       f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{si}</sst>')
    return buf.getvalue()


W_NS = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def _runs(text: str, split: bool = False) -> str:
    if split and len(text) > 3:
        parts = [text[: len(text) // 2], text[len(text) // 2:]]
    else:
        parts = [text]
    return "".join(f'<w:r><w:t xml:space="preserve">{escape(p)}</w:t></w:r>' for p in parts)


def docx_bytes(body: list, header: str | None = None, footer: str | None = None, split_runs: bool = False) -> bytes:
    """``body`` holds paragraph strings and tables (lists of rows of cell strings or (text, span) pairs)."""
    parts = []
    for item in body:
        if isinstance(item, str):
            parts.append(f"<w:p>{_runs(item, split_runs)}</w:p>")
        else:
            rows = []
            for row in item:
                cells = []
                for cell in row:
                    if isinstance(cell, tuple) and cell[0] == "vmerge":
                        cells.append('<w:tc><w:tcPr><w:vMerge/></w:tcPr><w:p/></w:tc>')
                        continue
                    text, span = cell if isinstance(cell, tuple) else (cell, 1)
                    props = f'<w:tcPr><w:gridSpan w:val="{span}"/></w:tcPr>' if span > 1 else ""
                    paras = "".join(f"<w:p>{_runs(t, split_runs)}</w:p>" for t in text.split("\n"))
                    cells.append(f"<w:tc>{props}{paras}</w:tc>")
                rows.append(f"<w:tr>{''.join(cells)}</w:tr>")
            parts.append(f"<w:tbl>{''.join(rows)}</w:tbl>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("word/document.xml", f'<w:document xmlns:w="{W_NS}"><w:body>{"".join(parts)}</w:body></w:document>')
        if header is not None:
            z.writestr("word/header1.xml", f'<w:hdr xmlns:w="{W_NS}"><w:p>{_runs(header, split_runs)}</w:p></w:hdr>')
        if footer is not None:
            z.writestr("word/footer1.xml", f'<w:ftr xmlns:w="{W_NS}"><w:p>{_runs(footer, split_runs)}</w:p></w:ftr>')
    return buf.getvalue()


def json_bytes(tables: list[dict[str, list]]) -> bytes:
    return json.dumps(tables, ensure_ascii=False).encode("utf-8")


def zip_bytes(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()
