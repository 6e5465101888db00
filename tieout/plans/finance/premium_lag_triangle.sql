WITH lags AS (
    SELECT medical_carrier, covered_month,
           date_diff('month', covered_month, bill_month)::INT AS lag_months,
           count(*) AS bill_lines, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS amount
    FROM medical_invoice_load JOIN employers USING (employer_id)
    WHERE covered_month IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(amount) OVER (PARTITION BY medical_carrier, covered_month ORDER BY lag_months))
          ::DECIMAL(18, 2) AS cumulative
FROM lags
