WITH places AS (
    SELECT employer_id, bill_month, ssn, org_level_1_code, org_level_2_code FROM employee_master_load
    QUALIFY row_number() OVER (PARTITION BY employer_id, bill_month, ssn ORDER BY
        last_hire_date DESC NULLS LAST, org_level_1_code NULLS LAST, org_level_2_code NULLS LAST) = 1
), postings AS (
    SELECT employer_id, bill_month, life_carrier, gl_payable, amount,
           if(coverage IN ('LIFE', 'AD+D', 'LTD'),
              concat_ws('-', '01', life_gl_er, coalesce(org_level_1_code, '0'),
                        coalesce(org_level_2_code, '0')),
              '01-' || life_gl_ee || '-01-01') AS account
    FROM life_report_load JOIN employers USING (employer_id)
    JOIN life_ledger_codes USING (employer_id) LEFT JOIN places USING (employer_id, bill_month, ssn)
), entries AS (
    SELECT employer_id, bill_month, life_carrier, false AS is_payable, account,
           if(amount > 0, 'D', 'C') AS entry_type, sum(abs(amount)) AS total
    FROM postings GROUP BY ALL
    UNION ALL
    SELECT employer_id, bill_month, life_carrier, true, '01-' || gl_payable || '-01-01', 'C',
           sum(amount)
    FROM postings GROUP BY ALL
)
SELECT employer_id, bill_month,
       row_number() OVER (PARTITION BY employer_id, bill_month
                          ORDER BY is_payable, account, entry_type) AS line_no,
       account, '11/5/2024' AS posting_date, entry_type, total::DECIMAL(18, 2) AS amount,
       'JE' AS journal, life_carrier || strftime(bill_month, ' %m-%Y') AS reference
FROM entries WHERE total != 0
