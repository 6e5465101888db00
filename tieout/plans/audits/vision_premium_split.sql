SELECT l.* EXCLUDE (member_id),
       coalesce(r.ee_cost, 0) AS ee_cost, coalesce(r.er_cost, l.cost) AS er_cost,
       vision_gl_ee AS gl_ee, if(is_cobra, vision_gl_cobra, vision_gl_er) AS gl_er
FROM vision_invoice_load l
JOIN employers USING (employer_id)
LEFT JOIN (FROM rates_by_amount WHERE benefit = 'vision') r USING (employer_id, bill_month, cost)
