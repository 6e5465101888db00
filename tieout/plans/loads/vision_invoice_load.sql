WITH per_file AS (
    SELECT * EXCLUDE (row_no), count(*) AS n FROM vision_cells GROUP BY ALL
), merged AS (
    SELECT * EXCLUDE (source_file, n), product(n)::BIGINT AS copies FROM per_file GROUP BY ALL
)
SELECT employer_id, bill_month,
       coalesce(cell['Member ID No.'], cell['Member ID Number']) AS member_id,
       trim(cell['Subscriber Name'], $whitespace) AS subscriber_name,
       CASE cell['Contract Type'] WHEN 'S' THEN 'Employee Only'
                                  WHEN 'S+DEP' THEN 'Employee + Child(ren)'
                                  WHEN '2P' THEN 'Employee + Spouse/DP'
                                  WHEN 'FAM' THEN 'Employee + Family' END AS tier,
       cell['Reason Code'] IS NOT NULL AS is_retro,
       cell['COBRA End Date'] IS NOT NULL AS is_cobra,
       if(abs(number) % 0.02 = 0.005, trunc(number, 2), round(number, 2))::DECIMAL(18, 2) AS cost
FROM merged, range(copies)
WHERE (amount IS NULL OR number IS NOT NULL)
  AND (sheet = 'Membership Details' OR cost IS DISTINCT FROM 0)
