WITH delivered AS (
    SELECT *, count(*) AS row_count FROM (
        SELECT employer_id, bill_month, 'employee_master' AS table_name FROM employee_master
        UNION ALL SELECT employer_id, bill_month, 'benefit_census' FROM benefit_census
        UNION ALL SELECT employer_id, bill_month, 'payroll_deductions' FROM payroll_deductions
        UNION ALL SELECT employer_id, bill_month, 'medical_invoice' FROM medical_invoice
        UNION ALL SELECT employer_id, bill_month, 'vision_sheets' FROM vision_sheets
        UNION ALL SELECT employer_id, bill_month, 'life_sheets' FROM life_sheets)
    GROUP BY ALL
), expected AS (
    FROM (SELECT employer_id,
                 unnest(generate_series(min(bill_month), max(bill_month), INTERVAL 1 MONTH))::DATE AS due
          FROM delivered GROUP BY employer_id)
    NATURAL JOIN (SELECT DISTINCT employer_id, table_name FROM delivered)
)
SELECT e.employer_id, due AS bill_month, e.table_name, max(d.bill_month) AS last_delivered,
       arg_max(row_count, d.bill_month) AS last_row_count
FROM expected e
LEFT JOIN delivered d
       ON d.employer_id = e.employer_id AND d.table_name = e.table_name AND d.bill_month <= due
GROUP BY e.employer_id, due, e.table_name
HAVING last_delivered IS DISTINCT FROM due
