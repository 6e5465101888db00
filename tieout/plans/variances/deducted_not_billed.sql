WITH lines AS (
    SELECT employer_id, bill_month, 'medical' AS benefit, ssn AS member, is_retro
    FROM medical_invoice_load
    UNION ALL
    SELECT employer_id, bill_month, 'vision', employee_number, is_retro
    FROM vision_invoice_load LEFT JOIN crosswalk_entries USING (employer_id, subscriber_name)
), unbilled AS (
    FROM (SELECT *, if(benefit = 'medical', ssn, employee_number) AS member
          FROM payroll_load WHERE benefit != 'life')
    ANTI JOIN (FROM lines WHERE NOT is_retro) USING (employer_id, bill_month, benefit, member)
)
SELECT employer_id, bill_month, benefit, employee_number, ssn, employee_amount, payroll_total,
       coalesce(invoiced, false) AS invoice_present
FROM unbilled
NATURAL LEFT JOIN (SELECT DISTINCT employer_id, bill_month, benefit, true AS invoiced FROM lines)
