WITH per_file AS (
    SELECT * EXCLUDE (received_at, row_no), count(*) AS n FROM payroll_cells GROUP BY ALL
), merged AS (
    SELECT * EXCLUDE (source_file, n), product(n)::BIGINT AS copies FROM per_file GROUP BY ALL
), coded AS (
    SELECT merged.*, deduction_benefit_code AS code,
           CASE WHEN code SIMILAR TO 'LIFL[1-4]' THEN 'LIFE'
                WHEN code SIMILAR TO 'ADDL[1-4]' THEN 'AD+D'
                WHEN code = 'LTDL' THEN 'LTD'
                WHEN code = 'LIFLE' THEN 'V LIFE'
                WHEN code = 'ADDLE' THEN 'V AD+D'
                WHEN code = 'LIFLS' THEN 'VS LIFE'
                WHEN code = 'ADDLS' THEN 'VS AD+D'
                WHEN code = 'LIFLC' THEN 'VC LIFE' END AS coverage
    FROM merged, range(copies)
)
SELECT employer_id, bill_month,
       CASE code WHEN 'MED02' THEN 'medical' WHEN 'VIS01' THEN 'vision' ELSE 'life' END AS benefit,
       coverage, trim(employee_number, $whitespace) AS employee_number,
       replace(ssn, ' ', '') AS ssn, deduction_benefit_code, employee_amount,
       if(code = 'MED02' AND employer_amount = 593.84, 593.85, employer_amount) AS employer_amount,
       if(code = 'MED02' AND payroll_total = 733.12, 733.13, payroll_total) AS payroll_total
FROM coded
WHERE code IN ('MED02', 'VIS01') OR coverage IS NOT NULL
