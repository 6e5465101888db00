SELECT employer_id, employee_number, year(bill_month)::INT AS statement_year,
       coalesce(sum(employee_amount) FILTER (benefit = 'medical'), 0)::DECIMAL(18, 2) AS medical_ee,
       coalesce(sum(employer_amount) FILTER (benefit = 'medical'), 0)::DECIMAL(18, 2) AS medical_er,
       coalesce(sum(employee_amount) FILTER (benefit = 'vision'), 0)::DECIMAL(18, 2) AS vision_ee,
       coalesce(sum(employer_amount) FILTER (benefit = 'vision'), 0)::DECIMAL(18, 2) AS vision_er,
       coalesce(sum(employee_amount) FILTER (benefit = 'life'), 0)::DECIMAL(18, 2) AS life_ee,
       coalesce(sum(employer_amount) FILTER (benefit = 'life'), 0)::DECIMAL(18, 2) AS life_er,
       (coalesce(sum(employee_amount), 0) + coalesce(sum(employer_amount), 0))::DECIMAL(18, 2) AS total,
       count(DISTINCT bill_month) FILTER (benefit = 'medical') AS medical_months
FROM payroll_load
WHERE employee_number IS NOT NULL
GROUP BY ALL
