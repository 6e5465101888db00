SELECT employer_id, ssn, min(bill_month) AS first_month, max(bill_month) AS last_month,
       count(DISTINCT bill_month) AS months, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS billed,
       left_on AS termination_date,
       CASE WHEN left_on IS NOT NULL
            THEN coalesce(sum(cost) FILTER (date_diff('month', left_on, bill_month) > 18), 0)
       END::DECIMAL(18, 2) AS billed_past_limit
FROM medical_invoice_load
NATURAL LEFT JOIN (SELECT employer_id, ssn, max(termination_date) AS left_on
                   FROM employee_master_load GROUP BY ALL)
WHERE is_cobra AND NOT is_retro AND ssn IS NOT NULL
GROUP BY employer_id, ssn, left_on
