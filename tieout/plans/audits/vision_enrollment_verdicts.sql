-- The vision enrollment audit without its line numbers, whose order is partly open.
WITH identified AS (
    FROM vision_invoice_load JOIN crosswalk_entries USING (employer_id, subscriber_name)
    WHERE NOT is_retro
)
SELECT employer_id, bill_month, employee_number, employee_name, deduction_benefit_long,
       benefit_option, tier,
       if(benefit_option = tier, 'Good', 'Issue - Bill Option does not match Core') AS audit,
       if(benefit_option = tier, '', 'Replace this text with Comments on issue') AS comments
FROM census_load
LEFT JOIN identified USING (employer_id, bill_month, employee_number)
LEFT JOIN employee_master_load USING (employer_id, bill_month, employee_number)
WHERE benefit = 'vision'
