WITH enrolled AS (FROM census_load WHERE benefit = 'medical')
SELECT employer_id, bill_month, ssn, subscriber_full_name, cost,
       (SELECT max(c.bill_month) FROM enrolled c
        WHERE c.employer_id = l.employer_id AND c.ssn = l.ssn AND c.bill_month < l.bill_month)
           AS last_enrolled,
       (SELECT min(c.bill_month) FROM enrolled c
        WHERE c.employer_id = l.employer_id AND c.ssn = l.ssn AND c.bill_month > l.bill_month)
           AS next_enrolled,
       EXISTS (FROM employee_master_load e
               WHERE e.employer_id = l.employer_id AND e.ssn = l.ssn AND e.bill_month = l.bill_month)
           AS in_master
FROM medical_invoice_load l ANTI JOIN enrolled USING (employer_id, bill_month, ssn)
WHERE NOT is_retro AND NOT is_cobra
