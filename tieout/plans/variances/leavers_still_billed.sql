WITH months AS (
    SELECT employer_id, bill_month FROM medical_invoice
    UNION SELECT employer_id, bill_month FROM vision_sheets
    UNION SELECT employer_id, bill_month FROM life_sheets
), latest_rows AS (
    SELECT m.bill_month, e.* EXCLUDE (bill_month)
    FROM months m JOIN employee_master_load e
      ON e.employer_id = m.employer_id AND e.bill_month <= m.bill_month
    QUALIFY e.bill_month = max(e.bill_month) OVER (PARTITION BY e.employer_id, m.bill_month, ssn)
), leavers AS (
    SELECT employer_id, bill_month, ssn, max(termination_date) AS termination_date
    FROM latest_rows GROUP BY ALL
    HAVING count(*) = count(*) FILTER (employment_status = 'Terminated')
), names AS (
    SELECT DISTINCT employer_id, bill_month, subscriber_name, ssn
    FROM latest_rows JOIN crosswalk_entries USING (employer_id, employee_number)
), charges AS (
    SELECT employer_id, bill_month, ssn, 'medical' AS benefit, cost
    FROM medical_invoice_load WHERE NOT is_retro AND NOT is_cobra
    UNION ALL
    SELECT employer_id, bill_month, ssn, 'vision', cost
    FROM vision_invoice_load NATURAL JOIN names WHERE NOT is_retro AND NOT is_cobra
    UNION ALL
    SELECT employer_id, bill_month, ssn, 'life', amount
    FROM life_report_load WHERE section = 'current'
)
SELECT employer_id, bill_month, ssn, termination_date,
       coalesce(sum(cost) FILTER (benefit = 'medical'), 0)::DECIMAL(18, 2) AS medical,
       coalesce(sum(cost) FILTER (benefit = 'vision'), 0)::DECIMAL(18, 2) AS vision,
       coalesce(sum(cost) FILTER (benefit = 'life'), 0)::DECIMAL(18, 2) AS life
FROM leavers NATURAL JOIN charges
WHERE termination_date < bill_month
GROUP BY ALL
HAVING medical > 0 OR vision > 0 OR life > 0
