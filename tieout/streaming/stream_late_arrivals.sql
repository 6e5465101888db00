WITH timed AS (
    SELECT *, received_at >= bill_month + INTERVAL 1 MONTH AS is_late FROM payroll_deductions
)
SELECT employer_id, date_trunc('week', received_at)::DATE AS week_start, count(*) AS row_count,
       count(*) FILTER (is_late) AS late_rows,
       coalesce(sum(payroll_total) FILTER (is_late), 0)::DECIMAL(18, 2) AS late_total,
       min(bill_month) FILTER (is_late) AS oldest_late_month
FROM timed
GROUP BY ALL
