-- Split vision lines with every matching crosswalk, payroll, census and master row, and a verdict.
WITH identified AS (
    FROM vision_premium_split LEFT JOIN crosswalk_entries USING (employer_id, subscriber_name)
)
SELECT l.*, p.employee_amount, p.employer_amount, p.payroll_total, c.benefit_option,
       e.* EXCLUDE (employer_id, bill_month, employee_number), e.employee_number AS listed_number,
       coalesce(strftime(termination_date, '%m-%Y'), 'unknown') AS left_in,
       regexp_replace((cost - payroll_total)::VARCHAR, '0\z', '') AS difference,
       CASE WHEN is_retro THEN 'Retro - Okay'
            WHEN is_cobra THEN 'COBRA - Emp Termed in ' || left_in
            WHEN employment_status = 'Terminated' THEN 'Termed in ' || left_in
            WHEN cost = payroll_total THEN 'Good'
            WHEN cost > payroll_total THEN 'Issue - Billed $' || difference || ' MORE than Payroll'
            WHEN cost < payroll_total THEN 'Issue - Bill $' || difference || ' LESS than Payroll'
            ELSE 'Issue - No Payroll Deduction' END AS audit
FROM identified l
LEFT JOIN (SELECT *, false AS is_retro FROM payroll_load WHERE benefit = 'vision') p
       USING (employer_id, bill_month, employee_number, is_retro)
LEFT JOIN (SELECT *, false AS is_retro FROM census_load WHERE benefit = 'vision') c
       USING (employer_id, bill_month, employee_number, is_retro)
LEFT JOIN employee_master_load e USING (employer_id, bill_month, employee_number)
