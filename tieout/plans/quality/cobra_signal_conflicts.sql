SELECT employer_id, bill_month, account_name_detail,
       account_name_detail IS DISTINCT FROM employer_name AS routed_cobra,
       coalesce(account_name_detail = employer_name || ' COBRA', false) AS split_cobra,
       is_cobra AS audited_cobra,
       count(*) AS bill_lines, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS billed
FROM medical_invoice_load JOIN employers USING (employer_id)
WHERE routed_cobra != split_cobra OR split_cobra != is_cobra
GROUP BY ALL
