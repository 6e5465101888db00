-- The employee master with missing tokens as null.
SELECT employer_id, bill_month, source_file, received_at, row_no,
       CASE WHEN COLUMNS('^(employee|employment|ssn|salary|full|deduction|job|pay|org)')
                 NOT IN ($missing_tokens)
            THEN COLUMNS('^(employee|employment|ssn|salary|full|deduction|job|pay|org)') END,
       scheduled_work_hours, hourly_pay_rate, last_hire_date, termination_date
FROM employee_master
