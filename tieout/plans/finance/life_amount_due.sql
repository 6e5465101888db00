SELECT employer_id, bill_month, coverage,
       count(DISTINCT ssn) FILTER (section = 'current') AS members,
       sum(if(section = 'current', amount, 0))::DECIMAL(18, 2) AS current_total,
       sum(if(section = 'adjustment', greatest(amount, 0), 0))::DECIMAL(18, 2) AS back_charges,
       sum(if(section = 'adjustment', least(amount, 0), 0))::DECIMAL(18, 2) AS refunds,
       (current_total + back_charges + refunds)::DECIMAL(18, 2) AS amount_due
FROM life_report_load
GROUP BY employer_id, bill_month, coverage
