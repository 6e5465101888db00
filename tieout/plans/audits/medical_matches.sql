-- Split medical lines with every matching payroll, census and master row, and a verdict.
SELECT l.*, p.employee_amount, p.employer_amount, p.payroll_total, c.deduction_benefit_long,
       e.* EXCLUDE (employer_id, bill_month, ssn), e.employee_number AS listed_number,
       coalesce(strftime(termination_date, '%m-%Y'), 'unknown') AS left_in,
       regexp_replace((cost - payroll_total)::VARCHAR, '0\z', '') AS difference,
       CASE WHEN is_retro THEN 'Retro - Okay'
            WHEN is_cobra THEN 'COBRA - Emp Termed in ' || left_in
            WHEN employment_status = 'Terminated' THEN 'Termed in ' || left_in
            WHEN abs(cost - payroll_total) <= 0.01 THEN 'Good'
            WHEN cost > payroll_total THEN 'Issue - Billed $' || difference || ' MORE than Payroll'
            WHEN cost < payroll_total THEN 'Issue - Bill $' || difference || ' LESS than Payroll'
            ELSE 'Issue - No Payroll Deduction' END AS audit
FROM medical_premium_split l
LEFT JOIN (SELECT *, false AS is_retro FROM payroll_load WHERE benefit = 'medical') p
       USING (employer_id, bill_month, ssn, is_retro)
LEFT JOIN (SELECT *, false AS is_retro FROM census_load WHERE benefit = 'medical') c
       USING (employer_id, bill_month, ssn, is_retro)
LEFT JOIN employee_master_load e USING (employer_id, bill_month, ssn)
