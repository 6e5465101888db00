WITH latest AS (
    FROM employee_master_load
    QUALIFY bill_month = max(bill_month) OVER (PARTITION BY employer_id, ssn)
), leavers AS (
    SELECT employer_id, ssn, max(termination_date) AS termination_date
    FROM latest GROUP BY ALL HAVING count(*) = count(*) FILTER (employment_status = 'Terminated')
)
SELECT employer_id, ssn, termination_date, count(DISTINCT covered_month) AS months,
       sum(if(cost > 0, cost, 0))::DECIMAL(18, 2) AS charged,
       sum(if(cost < 0, -cost, 0))::DECIMAL(18, 2) AS credited,
       coalesce(sum(cost), 0)::DECIMAL(18, 2) AS unrecovered
FROM leavers JOIN medical_invoice_load USING (employer_id, ssn)
WHERE NOT is_cobra AND covered_month > termination_date
GROUP BY ALL
