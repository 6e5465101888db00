-- The medical and vision journals together, posted on 5 November 2024.
WITH shares AS (
    SELECT employer_id, bill_month, benefit, '01-' || gl_ee || '-01-01' AS account,
           coalesce(ee_cost, 0) AS share
    FROM tiered_matches
    UNION ALL
    SELECT employer_id, bill_month, benefit,
           '01-' || gl_er || '-' || org_level_1_code || '-' || org_level_2_code, coalesce(er_cost, 0)
    FROM tiered_matches
), postings AS (
    SELECT employer_id, bill_month, benefit, account, if(share > 0, 'D', 'C') AS entry_type,
           false AS is_payable, sum(abs(share)) AS amount
    FROM shares GROUP BY ALL
    UNION ALL
    SELECT employer_id, bill_month, benefit, '01-' || gl_payable || '-01-01', 'C', true,
           coalesce(sum(cost), 0)
    FROM tiered_matches JOIN employers USING (employer_id) GROUP BY ALL
)
SELECT employer_id, bill_month, benefit,
       if(benefit = 'medical', medical_carrier, vision_carrier) AS carrier,
       row_number() OVER (PARTITION BY employer_id, bill_month, benefit
                          ORDER BY is_payable, account, entry_type) AS line_no,
       account, '11/5/2024' AS posting_date, entry_type, amount::DECIMAL(18, 2) AS amount,
       'JE' AS journal, carrier || strftime(bill_month, ' %m-%Y') AS reference
FROM postings JOIN employers USING (employer_id)
WHERE benefit = 'vision' OR amount != 0
