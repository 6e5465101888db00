SELECT l.* EXCLUDE (member_hcc_id, covered_month),
       if(account_name_detail = employer_name || ' COBRA', l.cost, coalesce(r.ee_cost, 0)) AS ee_cost,
       if(account_name_detail = employer_name || ' COBRA', 0, coalesce(r.er_cost, l.cost)) AS er_cost,
       if(account_name_detail = employer_name, medical_gl_ee, medical_gl_cobra) AS gl_ee,
       if(account_name_detail = employer_name, medical_gl_er, medical_gl_cobra) AS gl_er
FROM medical_invoice_load l
JOIN employers USING (employer_id)
LEFT JOIN (FROM rates_by_amount WHERE benefit = 'medical') r USING (employer_id, bill_month, cost)
