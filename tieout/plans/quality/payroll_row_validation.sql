SELECT employer_id, bill_month, source_file, row_no,
       coalesce(trim(employee_number, $whitespace), '') = '' AS no_number,
       coalesce(replace(ssn, ' ', ''), '') NOT SIMILAR TO '[0-9]{9}' AS bad_ssn,
       deduction_benefit_code IS NULL AS no_code,
       payroll_total IS NULL AS no_total,
       coalesce(employee_amount + employer_amount != payroll_total, false) AS bad_sum
FROM payroll_cells
WHERE no_number OR bad_ssn OR no_code OR no_total OR bad_sum
