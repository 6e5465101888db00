WITH months AS (
    SELECT DISTINCT employer_id, employee_number, benefit, benefit_option, bill_month,
           max(bill_month) OVER (PARTITION BY employer_id) AS latest
    FROM census_load
), spans AS (
    SELECT *, bill_month - to_months(row_number() OVER (
                  PARTITION BY employer_id, employee_number, benefit, benefit_option
                  ORDER BY bill_month)::INT) AS span
    FROM months WHERE employee_number IS NOT NULL AND benefit_option IS NOT NULL
)
SELECT employer_id, employee_number, benefit, benefit_option, min(bill_month) AS first_month,
       max(bill_month) AS last_month, count(*)::INT AS months, bool_or(bill_month = latest) AS is_open
FROM spans
GROUP BY employer_id, employee_number, benefit, benefit_option, span
