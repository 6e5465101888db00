SELECT employer_id, bill_month, benefit, count(*) AS journal_rows,
       sum(if(entry_type = 'D', amount, 0))::DECIMAL(18, 2) AS debits,
       sum(if(entry_type = 'C', amount, 0))::DECIMAL(18, 2) AS credits,
       debits = credits AS balanced
FROM journals
GROUP BY employer_id, bill_month, benefit
