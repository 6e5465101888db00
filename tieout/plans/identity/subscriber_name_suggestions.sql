WITH names AS (
    SELECT DISTINCT employer_id, subscriber_name,
           nullif(upper(regexp_replace(strip_accents(subscriber_name), '[^A-Za-z]', '', 'g')), '') AS a
    FROM unmatched_subscribers WHERE subscriber_name IS NOT NULL
), staff AS (
    SELECT DISTINCT employer_id, employee_number,
           nullif(upper(regexp_replace(strip_accents(employee_name), '[^A-Za-z]', '', 'g')), '') AS b
    FROM employee_master_load WHERE employee_number IS NOT NULL
), nearest AS (
    SELECT employer_id, subscriber_name, employee_number, levenshtein(a, b)::INT AS distance
    FROM names JOIN staff USING (employer_id)
    WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY employer_id, subscriber_name)
)
SELECT employer_id, subscriber_name, min(employee_number) AS employee_number,
       min(distance) AS distance, count(DISTINCT employee_number) AS candidates
FROM names LEFT JOIN nearest USING (employer_id, subscriber_name)
GROUP BY ALL
