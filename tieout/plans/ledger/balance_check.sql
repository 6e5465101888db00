WITH invoiced AS (
    SELECT employer_id, bill_month, benefit, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS invoice_total
    FROM (SELECT *, 'medical' AS benefit FROM medical_premium_split
          UNION ALL BY NAME
          SELECT *, 'vision' AS benefit FROM vision_premium_split)
    GROUP BY ALL
), audited AS (
    SELECT employer_id, bill_month, benefit, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS bill_total,
           (coalesce(sum(ee_cost), 0) + coalesce(sum(er_cost), 0))::DECIMAL(18, 2) AS split_total
    FROM tiered_matches GROUP BY ALL
)
SELECT *, if(bill_total = split_total, 'In Balance, Bill = $' || bill_total,
             'Out of balance by $' || (bill_total - split_total)) AS message
FROM invoiced JOIN audited USING (employer_id, bill_month, benefit)
