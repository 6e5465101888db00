-- Each billed vision name, when it was first billed, and its only number in the crosswalk.
SELECT employer_id, subscriber_name, min(bill_month) AS first_billed, listed_number
FROM vision_invoice_load
NATURAL LEFT JOIN (
    SELECT employer_id, subscriber_name, min(trim(employee_number, $whitespace)) AS listed_number
    FROM crosswalk_entries
    GROUP BY ALL HAVING count(DISTINCT trim(employee_number, $whitespace)) = 1)
WHERE subscriber_name IS NOT NULL
GROUP BY ALL
