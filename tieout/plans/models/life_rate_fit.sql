WITH points AS (
    SELECT employer_id, coverage, amount::DOUBLE AS y,
           hourly_pay_rate::DOUBLE * scheduled_work_hours * 52 / 1000 AS x
    FROM life_report_load JOIN employee_master_load USING (employer_id, bill_month, ssn)
    WHERE section = 'current' AND coverage IN ('LIFE', 'AD+D', 'LTD') AND isfinite(x) AND x > 0
), rates AS (
    SELECT employer_id, coverage, sum(x * y) / sum(x * x) AS rate FROM points GROUP BY ALL
)
SELECT employer_id, coverage, count(*) AS points, rate,
       count(*) FILTER (abs(y - rate * x) > abs(rate * x) / 2) AS outliers
FROM points JOIN rates USING (employer_id, coverage)
GROUP BY ALL
