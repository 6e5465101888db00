"""Row-by-row builders for small input tables. All people, SSNs and amounts are synthetic."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tieout.profiles import TIERS
from tieout.schemas import TABLE_SCHEMAS

MONTH = dt.date(2024, 8, 1)
EMPLOYER = "Example Works"
# Premium, employee share and employer share for each of the four tiers.
RATES = (
    ("100.00", "20.00", "80.00"),
    ("180.50", "45.25", "135.25"),
    ("220.10", "60.10", "160.00"),
    ("310.75", "95.50", "215.25"),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<string>": pa.list_(pa.string()),
}


def ssn(member: int) -> str:
    return f"000{member:03d}{member:03d}"


def month(offset: int) -> dt.date:
    year, month_index = divmod(MONTH.year * 12 + MONTH.month - 1 + offset, 12)
    return dt.date(year, month_index + 1, 1)


def write_table(name: str, rows: list[dict], path: Path) -> None:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class Books:
    """Input table builder. Rows default to one employer and month; amounts may be strings."""

    def __init__(self):
        self.tables = {name: [] for name in TABLE_SCHEMAS}

    def add(self, table: str, **values) -> None:
        metadata = {
            "employer_id": 1,
            "bill_month": MONTH,
            "source_file": "first.xlsx",
            "received_at": dt.datetime.combine(
                values.get("bill_month", MONTH), dt.time(9)
            ),
            "row_no": len(self.tables[table]) + 2,
        }
        for name, value in values.items():
            if TABLE_SCHEMAS[table][name].startswith("decimal") and value is not None:
                values[name] = Decimal(value)
        self.tables[table].append(metadata | values)

    def with_employer(self, employer_id: int = 1) -> "Books":
        codes = {"gl_ee": "2400", "gl_er": "7100", "gl_cobra": "1400"}
        self.add(
            "employers",
            employer_id=employer_id,
            employer_name=EMPLOYER,
            medical_carrier='Médica, "A/B"',
            vision_carrier="Clearview",
            life_carrier="Longlife",
            gl_payable="2000",
            **{
                f"{b}_{name}": code
                for b in ("medical", "vision")
                for name, code in codes.items()
            },
        )
        self.rates(employer_id=employer_id)
        return self

    def rates(self, rates=RATES, **overrides) -> None:
        for benefit in ("medical", "vision"):
            for tier_no, (tier, amounts) in enumerate(zip(TIERS, rates)):
                rate = dict(zip(("premium", "ee_cost", "er_cost"), amounts))
                self.add(
                    "rate_cards",
                    benefit=benefit,
                    tier_no=tier_no,
                    tier=tier,
                    **rate,
                    **overrides,
                )

    def employee(self, member: int, org: str = "10-01", **overrides) -> None:
        division, location = org.split("-")
        defaults = {
            "employee_name": f"Member, No {member}",
            "employment_status": "Active",
        }
        codes = {
            "org_level_1_code": f" {division}",
            "org_level_2_code": f"{location}\t",
        }
        self.add(
            "employee_master",
            **(_format_identifiers(member) | defaults | codes | overrides),
        )

    def election(
        self, member: int, code: str = "MED02", tier: int = 0, **overrides
    ) -> None:
        fields = {"deduction_benefit_code": code, "benefit_option": TIERS[tier]}
        self.add("benefit_census", **(_format_identifiers(member) | fields | overrides))

    def deduction(
        self, member: int, total: str | None, code: str = "MED02", **overrides
    ) -> None:
        fields = {"deduction_benefit_code": code, "payroll_total": total}
        self.add(
            "payroll_deductions", **(_format_identifiers(member) | fields | overrides)
        )

    def medical_line(self, member: int, cost: str | None, **overrides) -> None:
        digits = ssn(member)
        defaults = {
            "bill_number": "B1",
            "account_name_detail": EMPLOYER,
            "member_ssn": f"{digits[:3]}-{digits[3:5]}-{digits[5:]}",
            "coverage_month": f"{overrides.get('bill_month', MONTH):%m/%Y}",
            "contract_type": "EE Only",
            "total_premium": cost,
        }
        self.add("medical_invoice", **(defaults | overrides))

    def sheet(self, table: str, sheet: str, rows: list[list], **metadata) -> None:
        for row_no, cells in enumerate(rows, start=1):
            if cells:
                self.add(table, sheet=sheet, row_no=row_no, cells=cells, **metadata)

    def workbook(self, kind: str, content: bytes, **metadata) -> None:
        file_metadata = {"source_file": f"_{kind}.xlsx"} | metadata
        self.add("inbox_workbooks", file_kind=kind, xlsx=content, **file_metadata)

    def write(self, output_dir: Path) -> str:
        for name, rows in self.tables.items():
            write_table(name, rows, output_dir / "tables" / f"{name}.parquet")
        return str(output_dir / "tables")


def _format_identifiers(member: int) -> dict[str, str]:
    """Format the employee number and SSN with the padding and spacing used in HR extracts."""
    digits = ssn(member)
    return {
        "employee_number": f" {member:04d} ",
        "ssn": f"{digits[:3]} {digits[3:5]} {digits[5:]}",
    }
