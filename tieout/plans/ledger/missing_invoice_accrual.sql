WITH arrived AS (
    SELECT DISTINCT employer_id, bill_month, benefit
    FROM (SELECT employer_id, bill_month, received_at, 'medical' AS benefit FROM medical_invoice
          UNION ALL SELECT employer_id, bill_month, received_at, 'vision' FROM vision_sheets)
    WHERE received_at < bill_month + INTERVAL 1 MONTH
), priced AS (
    SELECT employer_id, bill_month, benefit, employee_number, ee_cost, er_cost
    FROM census_load ANTI JOIN arrived USING (employer_id, bill_month, benefit)
    JOIN rate_cards USING (employer_id, bill_month, benefit)
    WHERE tier = benefit_option AND employee_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employer_id, bill_month, benefit, employee_number
                               ORDER BY tier_no) = 1
), places AS (
    SELECT employer_id, bill_month, employee_number,
           coalesce(org_level_1_code, '0') || '-' || coalesce(org_level_2_code, '0') AS org
    FROM employee_master_load
    QUALIFY row_number() OVER (PARTITION BY employer_id, bill_month, employee_number ORDER BY
        last_hire_date DESC NULLS LAST, org_level_1_code NULLS LAST, org_level_2_code NULLS LAST) = 1
), legs AS (
    SELECT employer_id, bill_month, benefit,
           '01-' || unnest([
               if(benefit = 'medical', medical_gl_ee, vision_gl_ee) || '-01-01',
               if(benefit = 'medical', medical_gl_er, vision_gl_er) || '-' || coalesce(org, '0-0'),
               gl_payable || '-01-01']) AS account,
           unnest([ee_cost, er_cost, -ee_cost - er_cost]) AS net
    FROM priced JOIN employers USING (employer_id)
    LEFT JOIN places USING (employer_id, bill_month, employee_number)
)
SELECT employer_id, bill_month, benefit, account, if(sum(net) > 0, 'D', 'C') AS entry_type,
       abs(sum(net))::DECIMAL(18, 2) AS amount, (bill_month + INTERVAL 1 MONTH)::DATE AS reverses_on
FROM legs GROUP BY employer_id, bill_month, benefit, account HAVING sum(net) != 0
