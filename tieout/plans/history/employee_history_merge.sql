WITH kept AS (
    SELECT *, [employment_status, job_code, org_level_1_code, org_level_2_code] AS tracked
    FROM employee_rows WHERE employee_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employer_id, bill_month, employee_number
                               ORDER BY received_at DESC, source_file DESC, row_no DESC) = 1
), starts AS (
    FROM kept
    QUALIFY tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY employer_id, employee_number ORDER BY bill_month)
)
SELECT employer_id, employee_number, (row_number() OVER in_order)::INT AS version_no,
       bill_month AS valid_from, lead(bill_month) OVER in_order AS valid_to,
       employment_status, job_code, org_level_1_code, org_level_2_code
FROM starts
WINDOW in_order AS (PARTITION BY employer_id, employee_number ORDER BY bill_month)
