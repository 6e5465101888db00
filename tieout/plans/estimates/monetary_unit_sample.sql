WITH laid_out AS (
    SELECT employer_id,
           (sum(abs(cost)) OVER (PARTITION BY employer_id ORDER BY bill_month, ssn NULLS FIRST, cost
                                 ROWS UNBOUNDED PRECEDING))::DECIMAL(18, 2) AS running_total,
           bill_month, ssn, cost
    FROM medical_invoice_load WHERE cost != 0
)
SELECT *, (floor((running_total + 12500) / 25000)
           - floor((running_total - abs(cost) + 12500) / 25000))::BIGINT AS hits
FROM laid_out
WHERE hits > 0
