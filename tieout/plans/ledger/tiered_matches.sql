-- The medical and vision audit rows together, with what the ledger needs of them.
SELECT employer_id, bill_month, benefit, cost, ee_cost, er_cost, gl_ee, gl_er, audit, listed_number,
       coalesce(org_level_1_code, '0') AS org_level_1_code,
       coalesce(org_level_2_code, '0') AS org_level_2_code
FROM (SELECT *, 'medical' AS benefit FROM medical_matches
      UNION ALL BY NAME
      SELECT *, 'vision' AS benefit FROM vision_matches)
