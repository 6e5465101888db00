WITH bill AS (
    SELECT employer_id, ssn, bill_month, sum(ee_cost) AS owed
    FROM medical_premium_split WHERE NOT is_cobra GROUP BY ALL
), pay AS (
    SELECT employer_id, ssn, bill_month, sum(employee_amount) AS paid
    FROM payroll_load WHERE benefit = 'medical' GROUP BY ALL
)
SELECT employer_id, ssn, bill_month,
       coalesce(owed, 0)::DECIMAL(18, 2) AS due, coalesce(paid, 0)::DECIMAL(18, 2) AS withheld,
       (sum(due - withheld) OVER (PARTITION BY employer_id, ssn ORDER BY bill_month))::DECIMAL(18, 2)
           AS balance
FROM bill FULL JOIN pay USING (employer_id, ssn, bill_month)
WHERE ssn IS NOT NULL
