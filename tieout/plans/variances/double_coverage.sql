SELECT bill_month, ssn, list_sort(list(DISTINCT employer_id)) AS employer_ids,
       sum(cost)::DECIMAL(18, 2) AS billed, bool_or(is_cobra) AS any_cobra
FROM medical_invoice_load
WHERE NOT is_retro AND cost > 0 AND ssn SIMILAR TO '[0-9]{9}'
GROUP BY ALL
HAVING count(DISTINCT employer_id) > 1
