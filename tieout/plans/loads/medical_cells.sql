-- The medical invoice's member rows with missing tokens as null.
SELECT employer_id, bill_month, source_file, received_at, row_no,
       CASE WHEN COLUMNS('number|hcc|name|ssn|coverage|type|activity') NOT IN ($missing_tokens)
            THEN COLUMNS('number|hcc|name|ssn|coverage|type|activity') END,
       member_dob, contract_size, total_premium
FROM medical_invoice
WHERE medical_invoice.bill_number NOT IN ($missing_tokens)
