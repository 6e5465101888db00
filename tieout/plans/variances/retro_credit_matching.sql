WITH numbered AS (
    SELECT employer_id, ssn, covered_month, abs(cost) AS amount, cost < 0 AS is_credit, bill_month,
           row_number() OVER (PARTITION BY employer_id, ssn, covered_month, cost ORDER BY bill_month)
               AS credit_no
    FROM medical_invoice_load WHERE cost > 0 OR (cost < 0 AND is_retro)
)
SELECT employer_id, ssn, covered_month, amount, credit_no, credit.bill_month AS credit_month,
       charge.bill_month AS charge_month,
       date_diff('month', charge_month, credit_month)::INT AS months_waited
FROM (FROM numbered WHERE is_credit) credit
LEFT JOIN (FROM numbered WHERE NOT is_credit) charge
     USING (employer_id, ssn, covered_month, amount, credit_no)
