"""Tests for reading and writing XLSX files. The corrupt files are synthetic."""

import io
import zipfile

import pytest

from tests.support.books import MONTH
from tests.support.compare import to_multiset, collect_rows
from tests.support.xlsx import build_workbook, build_xlsx_package
from tieout.plans.intake import workbook_scan
from tieout.sinks.versioned import read_table
from tieout.sources.tables import Tables

STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="mm/dd/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/>'
    '<numFmt numFmtId="166" formatCode="h:mm"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
    '<xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs>'
)


def test_scan_reads_folders_and_reports_unreadable_files(spark, tmp_path):
    valid_xlsx = build_workbook({"First": [["a"]], "Second": [[], [None, "b"]]})
    files = {
        "_payroll 1+.xlsx": valid_xlsx,
        "~$open.xlsx": b"lock",
        "empty.xlsx": b"",
        "cut.xlsx": valid_xlsx[: len(valid_xlsx) // 2],
        "half.xlsx": build_xlsx_package(
            {"Fine": "<row><c><v>1</v></c></row>", "Broken": "<row>"}
        ),
        "row.xlsx": build_xlsx_package(
            {"Huge": f'<row r="{"9" * 30}"><c><v>1</v></c></row>'}
        ),
        "locked.xlsx": bytes.fromhex("D0CF11E0A1B11AE1") + bytes(500),
    }
    payroll_dir = tmp_path / "in/7/2024-08/payroll"
    payroll_dir.mkdir(parents=True)
    for name, content in files.items():
        (payroll_dir / name).write_bytes(content)
    result_df = workbook_scan(
        spark, Tables(spark), f"{tmp_path}/out", f"{tmp_path}/in/*/*/*/*.xlsx"
    )
    assert collect_rows(result_df) == to_multiset(
        [
            (7, MONTH, "_payroll 1+.xlsx", "First", 1, ["a"]),
            (7, MONTH, "_payroll 1+.xlsx", "Second", 2, [None, "b"]),
        ]
    )
    unreadable_df = read_table(spark, f"{tmp_path}/out/unreadable_files")
    assert dict(unreadable_df.select("source_file", "problem").collect()) == {
        "empty.xlsx": "empty",
        "cut.xlsx": "damaged",
        "half.xlsx": "damaged",
        "row.xlsx": "damaged",
        "locked.xlsx": "locked",
    }


def test_scan_raises_when_pattern_matches_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No file matches"):
        workbook_scan(spark, Tables(spark), pattern=f"{tmp_path}/*/*.xlsx")


def test_scan_raises_when_no_files_follow_directory_layout(spark, tmp_path):
    (tmp_path / "loose.xlsx").write_bytes(b"")
    with pytest.raises(ValueError, match="Workbooks must lie in"):
        workbook_scan(spark, Tables(spark), pattern=f"{tmp_path}/*.xlsx")
