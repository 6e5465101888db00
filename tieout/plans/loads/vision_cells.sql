-- Each vision line's cells by header, with missing tokens as null, and its amount as a number.
WITH layouts (sheet, header_row, headers) AS (
    VALUES ('Membership Details', 2,
            ['Member ID No.', 'Subscriber Name', ' Employee Number', 'Group No./ Suffix', 'Class',
             'Volume', 'Product Type', 'Contract Type', ' Number Covered', ' Premium Amount',
             'COBRA End Date']),
           ('Eligibility Changes', 4,
            ['Member ID Number', 'Subscriber Name', 'Product Type', 'Effective Date', 'Prem. Adj',
             'Reason Code'])
), named AS (
    SELECT employer_id, bill_month, source_file, sheet, line.row_no,
           map(headers, [CASE WHEN text NOT IN ($missing_tokens) THEN text END FOR text IN
                         [line.cells[list_position(head.cells, header)] FOR header IN headers]]) AS cell
    FROM vision_sheets line
    JOIN vision_sheets head USING (employer_id, bill_month, source_file, sheet)
    JOIN layouts USING (sheet)
    WHERE head.row_no = header_row AND line.row_no > header_row
)
SELECT *, coalesce(cell[' Premium Amount'], cell['Prem. Adj']) AS amount,
       trim(translate(amount, '$,', ''), $whitespace) AS digits,
       CASE WHEN digits SIMILAR TO '[+-]?[0-9]{1,15}(\.[0-9]+)?'
            THEN try_cast(digits AS DECIMAL(38, 22)) END AS number
FROM named
WHERE cell['Product Type'] IS NOT NULL
