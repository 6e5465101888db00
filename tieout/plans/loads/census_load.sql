WITH cells AS (
    SELECT employer_id, bill_month, source_file,
           CASE WHEN COLUMNS('number|ssn|benefit') NOT IN ($missing_tokens)
                THEN COLUMNS('number|ssn|benefit') END
    FROM benefit_census
), per_file AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
), merged AS (
    SELECT * EXCLUDE (source_file, n), product(n)::BIGINT AS copies FROM per_file GROUP BY ALL
)
SELECT employer_id, bill_month,
       if(deduction_benefit_code = 'MED02', 'medical', 'vision') AS benefit,
       trim(employee_number, $whitespace) AS employee_number, replace(ssn, ' ', '') AS ssn,
       deduction_benefit_long, benefit_option
FROM merged, range(copies)
WHERE deduction_benefit_code IN ('MED02', 'VIS01')
