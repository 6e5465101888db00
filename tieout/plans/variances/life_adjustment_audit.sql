WITH sections AS (
    SELECT employer_id, bill_month, ssn, coverage, section, sum(amount)::DECIMAL(18, 2) AS amount
    FROM life_report_load GROUP BY ALL HAVING sum(amount) != 0
), compared AS (
    SELECT employer_id, a.bill_month, ssn, coverage, a.amount AS adjustment,
           arg_max(b.amount, b.bill_month) FILTER (b.section = 'current') AS premium,
           sum(if(b.bill_month < a.bill_month, b.amount, 0))::DECIMAL(18, 2) AS billed_before
    FROM sections a JOIN sections b USING (employer_id, ssn, coverage)
    WHERE a.section = 'adjustment' AND b.bill_month <= a.bill_month
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN premium IS NULL THEN 'never_billed'
                   WHEN adjustment < 0 AND billed_before + adjustment < 0 THEN 'exceeds_billed'
                   WHEN adjustment % premium = 0 THEN 'whole_months'
                   ELSE 'other_amount' END AS finding,
           (SELECT count(DISTINCT s.bill_month) FROM life_sheets s
            WHERE s.employer_id = c.employer_id
              AND date_diff('month', s.bill_month, c.bill_month) BETWEEN 1 AND 3) AS earlier_reports
    FROM compared c
)
SELECT * EXCLUDE (earlier_reports) REPLACE (
    if(earlier_reports < 3 AND finding LIKE '%_billed', 'no_history', finding) AS finding)
FROM judged
