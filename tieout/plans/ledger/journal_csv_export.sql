SELECT employer_id, bill_month, benefit,
       replace(carrier, '/', '_') || strftime(bill_month, '_GL_%m-%Y.csv') AS file_name,
       line_no, account, posting_date, entry_type, amount, journal, reference
FROM journals
