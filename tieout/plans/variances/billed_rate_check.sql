WITH rates AS (FROM rate_cards WHERE benefit = 'medical')
SELECT employer_id, bill_month, ssn, tier, cost, expected,
       (cost - expected)::DECIMAL(18, 2) AS difference,
       CASE WHEN expected IS NULL THEN 'no_rate'
            WHEN EXISTS (FROM rates r WHERE r.employer_id = l.employer_id AND r.premium = cost
                         AND r.tier = l.tier AND r.bill_month < l.bill_month) THEN 'old_rate'
            WHEN EXISTS (FROM rates r WHERE r.employer_id = l.employer_id AND r.premium = cost
                         AND r.bill_month = l.bill_month) THEN 'other_tier'
            WHEN cost > 0 AND cost < expected THEN 'partial'
            ELSE 'off_card' END AS finding
FROM medical_invoice_load l
NATURAL LEFT JOIN (SELECT employer_id, bill_month, tier, arg_min(premium, tier_no) AS expected
                   FROM rates GROUP BY ALL)
WHERE NOT is_retro AND tier IS NOT NULL AND cost IS NOT NULL AND cost IS DISTINCT FROM expected
