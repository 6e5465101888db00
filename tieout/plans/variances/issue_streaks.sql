WITH issues AS (
    SELECT *, lag(bill_month) OVER (PARTITION BY employer_id, ssn ORDER BY bill_month)
              IS DISTINCT FROM bill_month - INTERVAL 1 MONTH AS starts
    FROM member_variance WHERE status != 'good'
), streaks AS (
    SELECT *, max(bill_month) FILTER (starts)
              OVER (PARTITION BY employer_id, ssn ORDER BY bill_month) AS first_month
    FROM issues
)
SELECT employer_id, ssn, first_month, max(bill_month) AS last_month, count(*)::INT AS months,
       sum(variance)::DECIMAL(18, 2) AS total_variance, arg_max(status, bill_month) AS last_status,
       max(bill_month) = max(latest) AS is_open
FROM streaks
NATURAL JOIN (SELECT employer_id, max(bill_month) AS latest FROM member_variance GROUP BY ALL)
GROUP BY ALL
HAVING count(*) >= 2
