-- The shares that each billed amount is split into: charges first, then refunds, then card order.
SELECT employer_id, bill_month, benefit, tier_no, is_refund,
       if(is_refund, -premium, premium) AS cost,
       if(is_refund, -ee_cost, ee_cost) AS ee_cost,
       if(is_refund, -er_cost, er_cost) AS er_cost
FROM (SELECT *, unnest([false, true]) AS is_refund FROM rate_cards)
QUALIFY row_number() OVER (PARTITION BY employer_id, bill_month, benefit, cost
                           ORDER BY is_refund, tier_no) = 1
