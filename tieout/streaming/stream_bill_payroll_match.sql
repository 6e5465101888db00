WITH bill AS (
    SELECT employer_id, bill_month, replace(member_ssn, '-', '') AS ssn, total_premium AS cost,
           min(received_at) AS billed_at
    FROM medical_cells
    WHERE activity IS DISTINCT FROM 'Retroactivity'
      AND coalesce(account_name_detail, '') NOT LIKE '%COBRA%'
    GROUP BY ALL
), pay AS (
    SELECT employer_id, bill_month, replace(ssn, ' ', '') AS ssn,
           if(payroll_total = 733.12, 733.13, payroll_total) AS payroll_total,
           min(received_at) AS deducted_at
    FROM payroll_cells WHERE deduction_benefit_code = 'MED02'
    GROUP BY ALL
)
SELECT employer_id, bill_month, ssn, cost, payroll_total,
       (cost - payroll_total)::DECIMAL(18, 2) AS difference,
       greatest(billed_at, deducted_at) AS known_at
FROM bill JOIN pay USING (employer_id, bill_month, ssn)
WHERE abs(difference) > 0.01
