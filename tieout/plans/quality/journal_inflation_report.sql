WITH lines AS (
    SELECT *, coalesce(e, 1) * if(is_retro, 1, coalesce(p, 1) * coalesce(c, 1)) AS copies
    FROM medical_invoice_load
    NATURAL LEFT JOIN (SELECT employer_id, bill_month, ssn, count(*) AS p
                       FROM payroll_load WHERE benefit = 'medical' GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT employer_id, bill_month, ssn, count(*) AS c
                       FROM census_load WHERE benefit = 'medical' GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT employer_id, bill_month, ssn, count(*) AS e
                       FROM employee_master_load GROUP BY ALL)
    WHERE ssn IS NOT NULL
)
SELECT employer_id, bill_month, ssn, count(*) AS bill_lines, coalesce(p, 0) AS payroll_rows,
       coalesce(c, 0) AS census_rows, coalesce(e, 0) AS master_rows,
       sum(copies)::BIGINT AS audit_rows,
       coalesce(sum(cost * (copies - 1)), 0)::DECIMAL(18, 2) AS overstated
FROM lines
GROUP BY ALL
HAVING audit_rows > bill_lines
