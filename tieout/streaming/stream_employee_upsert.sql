SELECT employer_id, employee_number, bill_month, received_at, ssn, employee_name, employment_status,
       org_level_1_code, org_level_2_code, hourly_pay_rate, termination_date
FROM employee_rows
WHERE employee_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employer_id, employee_number
                           ORDER BY bill_month DESC, received_at DESC, source_file DESC, row_no DESC) = 1
