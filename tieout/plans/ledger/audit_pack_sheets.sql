-- The sheets of the audit packs, without the paths of their files.
WITH enrolled AS (
    SELECT employer_id, bill_month, 'medical' AS benefit FROM medical_enrollment_verdicts
    UNION ALL
    SELECT employer_id, bill_month, 'vision' FROM vision_enrollment_verdicts
), invoices AS (
    SELECT *, strftime(bill_month, 'GL_%m-%Y') AS journal_sheet
    FROM balance_check
    NATURAL JOIN (SELECT employer_id, bill_month, benefit, count(*) AS audit_rows
                  FROM tiered_matches GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT *, count(*) AS enrollment_rows FROM enrolled GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT employer_id, bill_month, benefit, count(*) AS journal_rows
                       FROM journals GROUP BY ALL)
)
SELECT employer_id, bill_month, benefit,
       unnest(['audit', 'audit', 'audit', 'journal']) AS pack,
       unnest([1, 2, 3, 1]) AS sheet_no,
       unnest(['Bill_Audit', 'Core_Audit', journal_sheet, journal_sheet]) AS sheet,
       unnest([coalesce(n, 0) FOR n IN [audit_rows + 1, enrollment_rows, journal_rows, journal_rows]])
           AS data_rows,
       unnest(['Cost(Bill) Total = $' || bill_total]) AS footer_audit,
       unnest(['GL Total = $' || split_total]) AS footer_comments
FROM invoices
