WITH cells AS (
    SELECT 'employee_master' AS table_name, bill_month, column_name, text
    FROM employee_master UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        COLUMNS('^(employee|employment|ssn|salary|full|deduction|job|pay|org)')))
    UNION ALL
    SELECT 'benefit_census', bill_month, column_name, text
    FROM benefit_census UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('number|ssn|benefit')))
    UNION ALL
    SELECT 'payroll_deductions', bill_month, column_name, text
    FROM payroll_deductions UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('number|ssn|code')))
), sorted_out AS (
    SELECT *, CASE WHEN text NOT IN ($missing_tokens) THEN text END AS real_text FROM cells
)
SELECT table_name, bill_month, column_name, count(*) AS row_count,
       count(*) - count(text) AS null_count, count(text) - count(real_text) AS token_count,
       count(*) FILTER (real_text != trim(real_text, $whitespace)) AS padded_count,
       count(DISTINCT real_text) AS distinct_count, max(length(real_text))::INT AS max_length
FROM sorted_out
GROUP BY ALL
