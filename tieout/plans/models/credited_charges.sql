-- Each member's monthly medical charge, and whether a credit for it came within three months.
SELECT DISTINCT employer_id, bill_month, ssn,
       EXISTS (FROM medical_invoice_load r
               WHERE r.employer_id = l.employer_id AND r.ssn = l.ssn AND r.is_retro AND r.cost < 0
                 AND r.covered_month = l.bill_month
                 AND date_diff('month', l.bill_month, r.bill_month) BETWEEN 1 AND 3) AS credited
FROM medical_invoice_load l
WHERE NOT is_retro AND NOT is_cobra AND ssn IS NOT NULL
