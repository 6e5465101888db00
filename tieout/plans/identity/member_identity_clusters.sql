WITH RECURSIVE links AS (
    SELECT employer_id, 'S:' || nullif(ssn, '') AS s, 'E:' || nullif(employee_number, '') AS other
    FROM employee_master_load
    UNION
    SELECT employer_id, 'S:' || nullif(ssn, ''), 'M:' || nullif(member_hcc_id, '')
    FROM medical_invoice_load
), edges AS (
    SELECT employer_id, unnest([s, other]) AS identifier, unnest([other, s]) AS neighbour FROM links
), reachable AS (
    SELECT DISTINCT employer_id, identifier, identifier AS member FROM edges WHERE identifier IS NOT NULL
    UNION
    SELECT employer_id, neighbour, member
    FROM reachable JOIN edges USING (employer_id, identifier) WHERE neighbour IS NOT NULL
)
SELECT employer_id, identifier, min(member) AS cluster_id, count(*) AS cluster_size,
       count(*) FILTER (member LIKE 'S:%') AS ssn_count
FROM reachable
GROUP BY ALL
