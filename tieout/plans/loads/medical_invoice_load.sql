WITH per_file AS (
    SELECT * EXCLUDE (received_at, row_no), count(*) AS n FROM medical_cells GROUP BY ALL
), merged AS (
    SELECT * EXCLUDE (source_file, n), product(n)::BIGINT AS copies FROM per_file GROUP BY ALL
)
SELECT employer_id, bill_month, replace(member_ssn, '-', '') AS ssn, member_hcc_id,
       subscriber_full_name, account_name_detail, coverage_month,
       CASE WHEN coverage_month SIMILAR TO '[0-9]{2}/[0-9]{4}' AND coverage_month NOT LIKE '%0000'
            THEN try_strptime(coverage_month, '%m/%Y')::DATE END AS covered_month,
       CASE contract_type WHEN 'EE Only' THEN 'Employee Only'
                          WHEN 'EE Plus Child' THEN 'Employee + Child(ren)'
                          WHEN 'EE Plus Spouse' THEN 'Employee + Spouse/DP'
                          WHEN 'Family' THEN 'Employee + Family' END AS tier,
       contract_size, activity,
       coalesce(activity = 'Retroactivity', false) AS is_retro,
       coalesce(contains(account_name_detail, 'COBRA'), false) AS is_cobra,
       total_premium AS cost
FROM merged, range(copies)
