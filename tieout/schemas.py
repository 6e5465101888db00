"""Input table schemas and the key columns shared across jobs."""

from collections.abc import Mapping

MONEY_TYPE = "decimal(18,2)"

# A reconciliation is scoped to one employer and month. These are part of every join and grouping key.
SCOPE_KEYS = ("employer_id", "bill_month")
INVOICE_KEYS = (*SCOPE_KEYS, "benefit")
FILE_KEYS = (*SCOPE_KEYS, "source_file")
SHEET_KEYS = (*FILE_KEYS, "sheet")

# Keys that identify a person across months. They are only meaningful within an employer.
PERSON_KEYS = ("employer_id", "ssn")
EMPLOYEE_KEYS = ("employer_id", "employee_number")
NAME = ("employer_id", "subscriber_name")

# An employee's division and location codes, used for cost allocation.
ORG_CODES = ("org_level_1_code", "org_level_2_code")

_SCOPE_TYPES = {"employer_id": "bigint", "bill_month": "date"}
METADATA_COLUMNS = {
    **_SCOPE_TYPES,
    "source_file": "string",
    "received_at": "timestamp_ntz",
}

# Source worksheet columns for each table with a single header row.
DATA_COLUMNS = {
    "employee_master": {
        "employee_number": "string",
        "ssn": "string",
        "employee_name": "string",
        "employment_status": "string",
        "employee_type": "string",
        "salary_or_hourly": "string",
        "full_part_time": "string",
        "deduction_benefit_group": "string",
        "job_code": "string",
        "job_title": "string",
        "pay_group": "string",
        "org_level_1_code": "string",
        "org_level_1": "string",
        "org_level_2_code": "string",
        "org_level_2": "string",
        "scheduled_work_hours": "double",
        "hourly_pay_rate": "decimal(18,4)",
        "last_hire_date": "date",
        "termination_date": "date",
    },
    "benefit_census": {
        "employee_number": "string",
        "ssn": "string",
        "deduction_benefit_code": "string",
        "deduction_benefit_long": "string",
        "benefit_option": "string",
    },
    "payroll_deductions": {
        "employee_number": "string",
        "ssn": "string",
        "deduction_benefit_code": "string",
        "employee_amount": MONEY_TYPE,
        "employer_amount": MONEY_TYPE,
        "payroll_total": MONEY_TYPE,
    },
    "medical_invoice": {
        "bill_number": "string",
        "account_hcc_id": "string",
        "account_hcc_id_detail": "string",
        "account_name_detail": "string",
        "plan_hcc_id": "string",
        "member_hcc_id": "string",
        "subscription_hcc_id": "string",
        "member_dob": "date",
        "member_ssn": "string",
        "subscriber_full_name": "string",
        "coverage_month": "string",
        "contract_type": "string",
        "contract_size": "int",
        "activity": "string",
        "total_premium": MONEY_TYPE,
    },
}

_GRID_SCHEMA = {
    **METADATA_COLUMNS,
    "sheet": "string",
    "row_no": "bigint",
    "cells": "array<string>",
}

TABLE_SCHEMAS = {
    **{
        name: {**METADATA_COLUMNS, "row_no": "bigint", **columns}
        for name, columns in DATA_COLUMNS.items()
    },
    "vision_sheets": _GRID_SCHEMA,
    "life_sheets": _GRID_SCHEMA,
    "inbox_workbooks": {**METADATA_COLUMNS, "file_kind": "string", "xlsx": "binary"},
    "employers": {
        "employer_id": "bigint",
        "employer_name": "string",
        "medical_carrier": "string",
        "vision_carrier": "string",
        "life_carrier": "string",
        "medical_gl_ee": "string",
        "medical_gl_er": "string",
        "medical_gl_cobra": "string",
        "vision_gl_ee": "string",
        "vision_gl_er": "string",
        "vision_gl_cobra": "string",
        "gl_payable": "string",
    },
    "rate_cards": {
        **_SCOPE_TYPES,
        "benefit": "string",
        "tier_no": "int",
        "tier": "string",
        "premium": MONEY_TYPE,
        "ee_cost": MONEY_TYPE,
        "er_cost": MONEY_TYPE,
    },
    "subscriber_crosswalk": {
        "employer_id": "bigint",
        "subscriber_name": "string",
        "employee_number": "string",
    },
    "life_ledger_codes": {
        "employer_id": "bigint",
        "life_gl_ee": "string",
        "life_gl_er": "string",
    },
    "review_notes": {
        "note_id": "bigint",
        **_SCOPE_TYPES,
        "benefit": "string",
        "employee_number": "string",
        "noted_at": "timestamp_ntz",
        "note_text": "string",
        "cause": "string",
    },
}

HR_EXTRACTS = ("employee_master", "benefit_census", "payroll_deductions")
MEDICAL_INPUTS = (*HR_EXTRACTS, "medical_invoice")

# The landing table for each kind of workbook.
LANDING_TABLES = {
    "employee": "employee_master",
    "census": "benefit_census",
    "payroll": "payroll_deductions",
    "medical": "medical_invoice",
    "vision": "vision_sheets",
    "life": "life_sheets",
}

# Schemas for the kinds of workbook whose table starts in row 1 of the first sheet.
FLAT_FILE_SCHEMAS = {
    **{
        kind: DATA_COLUMNS[name]
        for kind, name in LANDING_TABLES.items()
        if name in DATA_COLUMNS
    },
    "crosswalk": {"subscriber_name": "string", "employee_number": "string"},
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
