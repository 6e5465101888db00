WITH rates AS (
    FROM rate_cards
    QUALIFY row_number() OVER (PARTITION BY employer_id, bill_month, benefit, tier ORDER BY tier_no) = 1
), staffed AS (
    FROM rates
    NATURAL LEFT JOIN (SELECT employer_id, bill_month, benefit, benefit_option AS tier,
                              count(DISTINCT employee_number) AS heads
                       FROM census_load GROUP BY ALL)
)
SELECT employer_id, n.bill_month, benefit, tier, o.premium AS old_premium, n.premium AS new_premium,
       coalesce(heads, 0) AS enrolled,
       (enrolled * (n.ee_cost - o.ee_cost))::DECIMAL(18, 2) AS ee_impact,
       (enrolled * (n.er_cost - o.er_cost))::DECIMAL(18, 2) AS er_impact
FROM staffed n JOIN rates o USING (employer_id, benefit, tier)
WHERE o.bill_month = n.bill_month - INTERVAL 1 MONTH
  AND (o.premium != n.premium OR o.ee_cost != n.ee_cost OR o.er_cost != n.er_cost)
