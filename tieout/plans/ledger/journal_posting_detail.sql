WITH shares AS (
    SELECT *, 'employee' AS leg, '01-' || gl_ee || '-01-01' AS account, ee_cost AS share
    FROM tiered_matches
    UNION ALL
    SELECT *, 'employer', concat_ws('-', '01', gl_er, org_level_1_code, org_level_2_code), er_cost
    FROM tiered_matches
)
SELECT employer_id, bill_month, benefit, account, if(share > 0, 'D', 'C') AS entry_type, leg,
       listed_number AS employee_number, count(*) AS postings,
       sum(abs(share))::DECIMAL(18, 2) AS amount
FROM shares
WHERE share != 0
GROUP BY ALL
