SELECT employer_id, bill_month, employee_number, ssn, name, coverage, amount AS invoice_sum
FROM life_report_load JOIN employee_master_load USING (employer_id, bill_month, ssn)
WHERE section = 'current' AND name IS NOT NULL AND employee_number IS NOT NULL
