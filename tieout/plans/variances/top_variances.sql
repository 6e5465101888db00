WITH exposures AS (
    SELECT employer_id, ssn, count(*) AS issue_months, sum(abs(variance))::DECIMAL(18, 2) AS exposure
    FROM member_variance WHERE status != 'good' GROUP BY ALL HAVING exposure > 0
)
SELECT employer_id,
       (row_number() OVER (PARTITION BY employer_id ORDER BY exposure DESC, ssn))::INT AS rank_no,
       ssn, issue_months, exposure, exposure / sum(exposure) OVER (PARTITION BY employer_id) AS share
FROM exposures
QUALIFY rank_no <= 10
