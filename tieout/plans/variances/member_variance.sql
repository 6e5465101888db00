WITH bill AS (
    SELECT employer_id, bill_month, ssn, count(*) AS n_lines, sum(cost) AS cost
    FROM medical_invoice_load WHERE NOT is_retro AND NOT is_cobra GROUP BY ALL
), pay AS (
    SELECT employer_id, bill_month, ssn, count(*) AS n_rows, sum(payroll_total) AS total
    FROM payroll_load WHERE benefit = 'medical' GROUP BY ALL
)
SELECT employer_id, bill_month, ssn,
       coalesce(n_lines, 0) AS bill_lines, coalesce(n_rows, 0) AS payroll_rows,
       coalesce(cost, 0)::DECIMAL(18, 2) AS billed, coalesce(total, 0)::DECIMAL(18, 2) AS deducted,
       (billed - deducted)::DECIMAL(18, 2) AS variance,
       CASE WHEN bill_lines = 0 THEN 'not_billed'
            WHEN payroll_rows = 0 THEN 'no_deduction'
            WHEN abs(variance) <= 0.01 THEN 'good'
            WHEN variance > 0 THEN 'overbilled'
            ELSE 'underbilled' END AS status
FROM bill FULL JOIN pay USING (employer_id, bill_month, ssn)
WHERE ssn IS NOT NULL
