SELECT coverage, (invoice_sum - payroll_total)::DECIMAL(18, 2) AS difference,
       count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM life_coverage_audit
WHERE abs(difference) > 0.01
GROUP BY coverage, difference
QUALIFY occurrences >= 0.005 * total_rows
