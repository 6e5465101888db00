WITH totals AS (
    SELECT employer_id, bill_month, org_level_1_code, org_level_2_code,
           (2 - grouping(org_level_1_code) - grouping(org_level_2_code))::INT AS depth,
           coalesce(sum(er_cost) FILTER (benefit = 'medical'), 0)::DECIMAL(18, 2) AS medical_er,
           coalesce(sum(er_cost) FILTER (benefit = 'vision'), 0)::DECIMAL(18, 2) AS vision_er,
           coalesce(sum(er_cost), 0)::DECIMAL(18, 2) AS total_er
    FROM tiered_matches
    GROUP BY employer_id, bill_month, ROLLUP (org_level_1_code, org_level_2_code)
)
SELECT part.*, part.total_er / nullif(whole.total_er, 0) AS share
FROM totals part JOIN totals whole USING (employer_id, bill_month)
WHERE whole.depth = 0
