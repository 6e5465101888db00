-- The payroll deductions with missing tokens as null.
SELECT employer_id, bill_month, source_file, received_at, row_no,
       CASE WHEN COLUMNS('number|ssn|code') NOT IN ($missing_tokens)
            THEN COLUMNS('number|ssn|code') END,
       employee_amount, employer_amount, payroll_total
FROM payroll_deductions
