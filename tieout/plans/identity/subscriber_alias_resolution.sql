WITH RECURSIVE cards AS (
    SELECT DISTINCT employer_id, subscriber_name, member_id
    FROM vision_invoice_load WHERE subscriber_name IS NOT NULL
), neighbours AS (
    SELECT DISTINCT employer_id, a.subscriber_name, b.subscriber_name AS neighbour
    FROM cards a JOIN cards b USING (employer_id, member_id)
), nearest (employer_id, subscriber_name, employee_number, hops)
  USING KEY (employer_id, subscriber_name, employee_number) AS (
    SELECT DISTINCT employer_id, subscriber_name, employee_number, 0
    FROM crosswalk_entries WHERE subscriber_name IS NOT NULL AND employee_number IS NOT NULL
    UNION ALL
    SELECT DISTINCT n.employer_id, neighbour, employee_number, hops + 1
    FROM nearest JOIN neighbours n USING (employer_id, subscriber_name)
    WHERE NOT EXISTS (FROM recurring.nearest seen
                      WHERE seen.employer_id = n.employer_id AND seen.subscriber_name = neighbour)
)
SELECT employer_id, subscriber_name, min(hops) AS hops,
       count(DISTINCT employee_number) AS candidates,
       CASE WHEN candidates = 1 THEN min(nearest.employee_number) END AS employee_number
FROM cards LEFT JOIN nearest USING (employer_id, subscriber_name)
GROUP BY employer_id, subscriber_name
