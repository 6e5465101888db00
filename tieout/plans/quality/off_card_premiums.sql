WITH lines AS (
    SELECT *, 'medical' AS benefit FROM medical_invoice_load
    UNION ALL BY NAME
    SELECT *, 'vision' AS benefit FROM vision_invoice_load
), off_card AS (
    SELECT employer_id, bill_month, benefit, tier, cost, count(*) AS bill_lines,
           sum(cost)::DECIMAL(18, 2) AS billed
    FROM lines l JOIN employers USING (employer_id)
    WHERE account_name_detail IS DISTINCT FROM employer_name || ' COBRA' AND cost != 0
      AND NOT EXISTS (FROM rate_cards r
                      WHERE r.employer_id = l.employer_id AND r.bill_month = l.bill_month
                        AND r.benefit = l.benefit AND abs(r.premium) = abs(l.cost))
    GROUP BY ALL
), tiers AS (
    SELECT employer_id, bill_month, benefit, tier,
           arg_min(premium * 100, tier_no)::HUGEINT AS premium_cents,
           arg_min(ee_cost * 100, tier_no)::HUGEINT AS ee_cents
    FROM rate_cards GROUP BY ALL
)
SELECT off_card.*,
       round(((billed * 1000)::HUGEINT * ee_cents // nullif(premium_cents, 0))::BIGINT * 0.001, 2)
           ::DECIMAL(18, 2) AS employee_share
FROM off_card LEFT JOIN tiers USING (employer_id, bill_month, benefit, tier)
