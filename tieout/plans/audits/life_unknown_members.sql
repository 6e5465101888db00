SELECT employer_id, bill_month, ssn, min(name) AS name, count(DISTINCT coverage) AS coverages,
       sum(amount)::DECIMAL(18, 2) AS billed
FROM life_report_load ANTI JOIN employee_master_load USING (employer_id, bill_month, ssn)
WHERE section = 'current'
GROUP BY ALL
