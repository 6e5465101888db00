WITH per_file AS (
    SELECT * EXCLUDE (sheet, row_no), count(*) AS n FROM life_cells GROUP BY ALL
), merged AS (
    SELECT * EXCLUDE (source_file, n), product(n)::BIGINT AS copies FROM per_file GROUP BY ALL
), long AS (
    SELECT *, unnest(map_keys(cell)[3:]) AS coverage FROM merged
), numbers AS (
    SELECT *, try_cast(cell[coverage] AS DECIMAL(38, 22)) AS number
    FROM long WHERE cell[coverage] SIMILAR TO '[+-]?[0-9]{1,15}(\.[0-9]+)?'
)
SELECT employer_id, bill_month, section,
       repeat('0', greatest(9 - length(cell['CERT NO.']), 0)) || cell['CERT NO.'] AS ssn,
       cell['NAME'] AS name, coverage,
       if(abs(number) % 0.02 = 0.005, trunc(number, 2), round(number, 2))::DECIMAL(18, 2) AS amount
FROM numbers, range(copies)
