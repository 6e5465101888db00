WITH arrivals AS (
    SELECT employer_id, bill_month, source_file, received_at, 'employee_master' AS input
    FROM employee_master
    UNION SELECT employer_id, bill_month, source_file, received_at, 'benefit_census' FROM benefit_census
    UNION SELECT employer_id, bill_month, source_file, received_at, 'medical_invoice' FROM medical_invoice
    UNION SELECT employer_id, bill_month, source_file, received_at, 'payroll_deductions'
          FROM payroll_deductions
), inputs AS (
    SELECT employer_id, bill_month, input, min(received_at) AS arrived FROM arrivals GROUP BY ALL
), scopes AS (
    SELECT employer_id, bill_month, count(*)::INT AS inputs_seen,
           CASE WHEN count(*) = 4 THEN max(arrived) END AS ready_at,
           CASE WHEN count(*) = 4 THEN first(input ORDER BY arrived DESC, input) END AS waited_for
    FROM inputs GROUP BY employer_id, bill_month
)
SELECT scopes.*,
       CASE WHEN inputs_seen = 4
            THEN count(DISTINCT [input, source_file]) FILTER (received_at > ready_at) END AS later_files
FROM scopes JOIN arrivals USING (employer_id, bill_month)
GROUP BY employer_id, bill_month, inputs_seen, ready_at, waited_for
