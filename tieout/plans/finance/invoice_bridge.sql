WITH members AS (
    SELECT employer_id, bill_month, [ssn] AS member, coalesce(sum(cost), 0) AS amount
    FROM medical_invoice_load WHERE NOT is_retro GROUP BY ALL
), compared AS (
    FROM members
    NATURAL FULL JOIN (SELECT employer_id, (bill_month + INTERVAL 1 MONTH)::DATE AS bill_month, member,
                              amount AS earlier FROM members)
), invoices AS (
    SELECT employer_id, bill_month, coalesce(sum(cost) FILTER (is_retro), 0) AS retro,
           coalesce(sum(cost), 0) AS total
    FROM medical_invoice_load GROUP BY employer_id, bill_month
    QUALIFY lag(bill_month) OVER (PARTITION BY employer_id ORDER BY bill_month)
            = bill_month - INTERVAL 1 MONTH
)
SELECT employer_id, bill_month, coalesce(sum(earlier), 0)::DECIMAL(18, 2) AS prior_total,
       coalesce(sum(amount) FILTER (earlier IS NULL), 0)::DECIMAL(18, 2) AS added,
       coalesce(-sum(earlier) FILTER (amount IS NULL), 0)::DECIMAL(18, 2) AS dropped,
       coalesce(sum(amount - earlier), 0)::DECIMAL(18, 2) AS changed,
       retro::DECIMAL(18, 2) AS retro_total, total::DECIMAL(18, 2) AS invoice_total,
       count(amount) FILTER (earlier IS NULL) AS members_added,
       count(earlier) FILTER (amount IS NULL) AS members_dropped
FROM invoices LEFT JOIN compared USING (employer_id, bill_month)
GROUP BY ALL
