SELECT employer_id, bill_month, coverage_month, employee_number, ssn, subscriber_full_name,
       account_name_detail, tier, contract_size, cost, activity, deduction_benefit_long,
       employee_amount, employer_amount, payroll_total, employment_status, employee_type,
       salary_or_hourly, full_part_time, deduction_benefit_group, scheduled_work_hours, job_code,
       job_title, pay_group, org_level_1_code, org_level_1, org_level_2_code, org_level_2,
       last_hire_date, termination_date, ee_cost, er_cost, audit,
       if(audit LIKE 'Issue%', 'Replace this text with Comments on issue', '') AS comments
FROM medical_matches
