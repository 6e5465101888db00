WITH accounts AS (
    SELECT employer_id, account, min(bill_month) AS first_month,
           max(max(bill_month)) OVER (PARTITION BY employer_id) AS last_month
    FROM journals GROUP BY employer_id, account
), calendar AS (
    SELECT employer_id, account,
           unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS bill_month
    FROM accounts
), monthly AS (
    SELECT employer_id, account, bill_month,
           sum(if(entry_type = 'D', amount, 0))::DECIMAL(18, 2) AS debits,
           sum(if(entry_type = 'C', amount, 0))::DECIMAL(18, 2) AS credits
    FROM calendar LEFT JOIN journals USING (employer_id, account, bill_month) GROUP BY ALL
)
SELECT employer_id, account, bill_month,
       (sum(debits - credits) OVER so_far - debits + credits)::DECIMAL(18, 2) AS opening_balance,
       debits, credits, (sum(debits - credits) OVER so_far)::DECIMAL(18, 2) AS closing_balance
FROM monthly
WINDOW so_far AS (PARTITION BY employer_id, account ORDER BY bill_month)
