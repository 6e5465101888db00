-- The crosswalk with missing tokens as null and trimmed names.
SELECT employer_id,
       CASE WHEN subscriber_name NOT IN ($missing_tokens)
            THEN trim(subscriber_name, $whitespace) END AS subscriber_name,
       CASE WHEN employee_number NOT IN ($missing_tokens) THEN employee_number END AS employee_number
FROM subscriber_crosswalk
