WITH billed AS (
    SELECT employer_id, bill_month, 'medical' AS benefit, ssn AS member, cost
    FROM medical_invoice_load WHERE NOT is_retro AND NOT is_cobra
    UNION
    SELECT employer_id, bill_month, 'vision', employee_number, cost
    FROM vision_invoice_load NATURAL JOIN crosswalk_entries WHERE NOT is_retro AND NOT is_cobra
), deducted AS (
    SELECT DISTINCT employer_id, bill_month, benefit, payroll_total,
           if(benefit = 'medical', ssn, employee_number) AS member
    FROM payroll_load
)
SELECT employer_id, benefit, payroll_total, cost, count(*) AS member_months,
       count(DISTINCT bill_month) AS months, max(bill_month) AS last_month
FROM billed NATURAL JOIN deducted
WHERE abs(cost - payroll_total) = 0.01
GROUP BY ALL
HAVING months >= 2
