SELECT r.* EXCLUDE (ee_cost, er_cost),
       (premium - r.ee_cost - r.er_cost)::DECIMAL(18, 2) AS share_gap,
       nullif(first_no, tier_no) AS shadowed_by,
       if(first_no < tier_no, first_ee - r.ee_cost, NULL)::DECIMAL(18, 2) AS ee_shift
FROM rate_cards r
NATURAL JOIN (SELECT employer_id, bill_month, benefit, premium, min(tier_no) AS first_no,
                     arg_min(ee_cost, tier_no) AS first_ee
              FROM rate_cards GROUP BY ALL)
WHERE share_gap != 0 OR first_no < tier_no
