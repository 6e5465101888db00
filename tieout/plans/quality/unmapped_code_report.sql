WITH fields AS (
    SELECT employer_id, bill_month, 'deduction_benefit_code' AS field,
           deduction_benefit_code AS raw_value,
           ['MED02', 'VIS01', 'LIFL1', 'LIFL2', 'LIFL3', 'LIFL4', 'ADDL1', 'ADDL2', 'ADDL3', 'ADDL4',
            'LTDL', 'LIFLE', 'ADDLE', 'LIFLS', 'ADDLS', 'LIFLC'] AS known
    FROM payroll_deductions
    UNION ALL
    SELECT employer_id, bill_month, 'benefit_option', benefit_option,
           ['Employee Only', 'Employee + Child(ren)', 'Employee + Spouse/DP', 'Employee + Family']
    FROM benefit_census
    UNION ALL
    SELECT employer_id, bill_month, 'contract_type', contract_type,
           ['EE Only', 'EE Plus Child', 'EE Plus Spouse', 'Family']
    FROM medical_invoice
)
SELECT field, raw_value, count(*) AS row_count, count(DISTINCT employer_id) AS employer_count,
       min(bill_month) AS first_month, max(bill_month) AS last_month,
       min([k FOR k IN known IF lower(k) = lower(trim(raw_value, $whitespace))][1]) AS likely_value
FROM fields
WHERE raw_value NOT IN ($missing_tokens) AND NOT list_contains(known, raw_value)
GROUP BY field, raw_value
