-- The employee master cleaned row by row, without merging files.
SELECT * REPLACE (
    trim(employee_number, $whitespace) AS employee_number,
    replace(ssn, ' ', '') AS ssn,
    trim(org_level_1_code, $whitespace) AS org_level_1_code,
    trim(org_level_2_code, $whitespace) AS org_level_2_code,
    CAST(if(abs(hourly_pay_rate) % 0.02 = 0.005, trunc(hourly_pay_rate, 2), round(hourly_pay_rate, 2))
         AS DECIMAL(18, 2)) AS hourly_pay_rate)
FROM employee_cells
