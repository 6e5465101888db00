-- The medical enrollment audit without its line numbers, whose order is partly open.
SELECT employer_id, bill_month, c.employee_number, employee_name, deduction_benefit_long,
       benefit_option, tier, contract_size, coverage_month,
       if(benefit_option = tier, 'Good', 'Issue - Bill Option does not match Core') AS audit,
       if(benefit_option = tier, '', 'Replace this text with Comments on issue') AS comments
FROM census_load c
LEFT JOIN (FROM medical_invoice_load WHERE NOT is_retro) USING (employer_id, bill_month, ssn)
LEFT JOIN employee_master_load USING (employer_id, bill_month, ssn)
WHERE benefit = 'medical'
