WITH files AS (
    SELECT employer_id, bill_month, trim(employee_number, $whitespace) AS employee_number,
           deduction_benefit_code, source_file, min(received_at) AS arrived,
           coalesce(sum(payroll_total), 0)::DECIMAL(18, 2) AS total
    FROM payroll_cells
    WHERE employee_number IS NOT NULL AND deduction_benefit_code IS NOT NULL
    GROUP BY ALL
), deductions AS (
    SELECT employer_id, bill_month, employee_number, deduction_benefit_code, count(*) AS versions,
           first(source_file ORDER BY arrived, source_file) AS first_file,
           last(source_file ORDER BY arrived, source_file) AS last_file,
           first(total ORDER BY arrived, source_file) AS first_total,
           last(total ORDER BY arrived, source_file) AS last_total
    FROM files GROUP BY ALL
)
SELECT *, (last_total - first_total)::DECIMAL(18, 2) AS difference
FROM deductions WHERE first_total != last_total
