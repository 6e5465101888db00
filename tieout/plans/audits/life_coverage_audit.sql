WITH matched AS (
    SELECT *, regexp_replace((invoice_sum - payroll_total)::VARCHAR, '0\z', '') AS difference
    FROM life_long_bill
    FULL JOIN (FROM payroll_load WHERE benefit = 'life')
         USING (employer_id, bill_month, employee_number, ssn, coverage)
)
SELECT employer_id, bill_month, name, employee_number, ssn, deduction_benefit_code, coverage,
       employee_amount, employer_amount, payroll_total, invoice_sum,
       CASE WHEN abs(invoice_sum - payroll_total) <= 0.01 THEN 'Good'
            WHEN invoice_sum > payroll_total THEN 'Issue - Billed $' || difference || ' MORE than Payroll'
            WHEN invoice_sum < payroll_total THEN 'Issue - Bill $' || difference || ' LESS than Payroll'
            ELSE 'Issue - No Payroll Deduction' END AS audit
FROM matched
