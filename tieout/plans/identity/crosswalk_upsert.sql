WITH listed AS (
    SELECT employer_id, subscriber_name, min(trim(employee_number, $whitespace)) AS listed_number,
           count(DISTINCT trim(employee_number, $whitespace)) AS numbers
    FROM crosswalk_entries WHERE subscriber_name IS NOT NULL GROUP BY ALL
)
SELECT employer_id, subscriber_name,
       CASE WHEN numbers = 1 THEN listed_number WHEN numbers > 1 THEN NULL
            ELSE sure.employee_number END AS employee_number,
       CASE WHEN numbers = 1 THEN 'kept'
            WHEN numbers > 1 THEN 'conflict'
            WHEN numbers IS NULL THEN 'inserted'
            WHEN sure.employee_number IS NULL THEN 'blank'
            ELSE 'filled' END AS action
FROM listed
FULL JOIN (FROM subscriber_name_suggestions WHERE candidates = 1 AND distance <= 1) sure
     USING (employer_id, subscriber_name)
