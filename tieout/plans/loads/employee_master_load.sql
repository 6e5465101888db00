WITH per_file AS (
    SELECT * EXCLUDE (received_at, row_no), count(*) AS n, min(row_no) AS row_no
    FROM employee_cells GROUP BY ALL
), merged AS (
    SELECT * EXCLUDE (source_file, row_no, n), product(n)::BIGINT AS copies,
           min({'file': source_file, 'row_no': row_no}) AS example
    FROM per_file GROUP BY ALL
)
SELECT e.* EXCLUDE (source_file, received_at, row_no)
FROM merged m
JOIN employee_rows e ON e.employer_id = m.employer_id AND e.bill_month = m.bill_month
                    AND e.source_file = m.example.file AND e.row_no = m.example.row_no,
     range(m.copies)
