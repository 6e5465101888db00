WITH enrolled AS (
    SELECT employer_id, bill_month,
           if(deduction_benefit_code = 'MED02', 'medical', 'vision') AS benefit,
           trim(employee_number, $whitespace) AS number, true AS is_enrolled,
           CASE WHEN benefit_option NOT IN ($missing_tokens) THEN benefit_option END AS tier
    FROM benefit_census
    WHERE deduction_benefit_code IN ('MED02', 'VIS01') AND employee_number NOT IN ($missing_tokens)
    QUALIFY row_number() OVER (PARTITION BY employer_id, bill_month, benefit, number
                               ORDER BY received_at DESC, source_file DESC, row_no DESC) = 1
), paid AS (
    SELECT employer_id, bill_month, benefit, employee_number AS number,
           coalesce(sum(payroll_total), 0)::DECIMAL(18, 2) AS deducted
    FROM payroll_load WHERE benefit != 'life' AND employee_number IS NOT NULL GROUP BY ALL
), rates AS (
    SELECT employer_id, bill_month, benefit, tier, arg_min(premium, tier_no) AS expected
    FROM rate_cards GROUP BY ALL
)
SELECT employer_id, bill_month, benefit, number AS employee_number, tier, expected, deducted,
       CASE WHEN has_census IS NULL THEN 'no_census'
            WHEN has_payroll IS NULL THEN 'no_payroll'
            WHEN is_enrolled IS NULL THEN 'not_enrolled'
            WHEN deducted IS NULL THEN 'not_deducted'
            WHEN expected IS NULL THEN 'no_rate'
            WHEN abs(deducted - expected) > 0.01 THEN 'wrong_amount' END AS finding
FROM enrolled
FULL JOIN paid USING (employer_id, bill_month, benefit, number)
LEFT JOIN rates USING (employer_id, bill_month, benefit, tier)
LEFT JOIN (SELECT DISTINCT employer_id, bill_month, true AS has_census FROM benefit_census)
    USING (employer_id, bill_month)
LEFT JOIN (SELECT DISTINCT employer_id, bill_month, true AS has_payroll FROM payroll_deductions)
    USING (employer_id, bill_month)
WHERE finding IS NOT NULL
