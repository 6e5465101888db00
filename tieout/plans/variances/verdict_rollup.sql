SELECT employer_id, bill_month, benefit, count(*) AS audit_rows,
       count(*) FILTER (audit LIKE 'Retro%') AS retro,
       count(*) FILTER (audit LIKE 'COBRA%') AS cobra,
       count(*) FILTER (audit LIKE 'Termed%') AS termed,
       count(*) FILTER (audit LIKE 'Good%') AS good,
       count(*) FILTER (audit LIKE 'Issue - Billed%') AS overbilled,
       count(*) FILTER (audit LIKE 'Issue - Bill $%') AS underbilled,
       count(*) FILTER (audit LIKE 'Issue - No%') AS unmatched,
       count(*) FILTER (audit LIKE 'Issue%') / count(*) AS issue_rate
FROM (SELECT employer_id, bill_month, benefit, audit FROM tiered_matches
      UNION ALL
      SELECT employer_id, bill_month, 'life', audit FROM life_coverage_audit)
GROUP BY CUBE (employer_id, bill_month, benefit)
HAVING count(*) > 0
