WITH lines AS (
    SELECT DISTINCT * EXCLUDE (source_file, received_at, row_no),
           coalesce(activity = 'Retroactivity', false) AS is_retro
    FROM medical_cells
)
SELECT employer_id, bill_month,
       count(*) FILTER (NOT is_retro) AS current_lines, count(*) FILTER (is_retro) AS retro_lines,
       coalesce(sum(total_premium) FILTER (NOT is_retro), 0)::DECIMAL(18, 2) AS current_total,
       coalesce(sum(total_premium) FILTER (is_retro), 0)::DECIMAL(18, 2) AS retro_total
FROM lines
GROUP BY ALL
