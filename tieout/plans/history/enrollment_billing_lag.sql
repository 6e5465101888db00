WITH starts AS (
    SELECT employer_id, ssn, min(bill_month) AS first_month
    FROM census_load WHERE benefit = 'medical' GROUP BY employer_id, ssn
    QUALIFY first_month > min(first_month) OVER (PARTITION BY employer_id) AND ssn IS NOT NULL
), lags AS (
    SELECT medical_carrier,
           (SELECT min(date_diff('month', first_month, bill_month)) FROM medical_invoice_load l
            WHERE l.employer_id = s.employer_id AND l.ssn = s.ssn AND bill_month >= first_month
              AND NOT is_retro)::INT AS lag_months
    FROM starts s JOIN employers USING (employer_id)
)
SELECT *, count(*) AS enrollments, count(*) / sum(count(*)) OVER (PARTITION BY medical_carrier) AS share
FROM lags
GROUP BY medical_carrier, lag_months
