SELECT employer_id, bill_month, subscriber_name,
       if(entries IS NULL, 'no_entry', 'blank_number') AS reason,
       count(*) AS bill_lines, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS billed
FROM vision_invoice_load
LEFT JOIN (SELECT employer_id, subscriber_name, count(*) AS entries, count(employee_number) AS numbers
           FROM crosswalk_entries GROUP BY ALL) USING (employer_id, subscriber_name)
WHERE entries IS NULL OR numbers < entries
GROUP BY ALL
