WITH issues AS (
    SELECT DISTINCT employer_id, bill_month, employee_number, audit
    FROM medical_bill_audit WHERE audit LIKE 'Issue%' AND employee_number IS NOT NULL
)
SELECT i.*, note_id, n.bill_month AS note_month,
       coalesce(note_text, 'Replace this text with Comments on issue') AS comments
FROM issues i
LEFT JOIN (FROM review_notes WHERE benefit = 'medical' AND trim(note_text, $whitespace) != '') n
       ON n.employer_id = i.employer_id AND n.employee_number = i.employee_number
      AND date_diff('month', n.bill_month, i.bill_month) BETWEEN 0 AND 3
QUALIFY row_number() OVER (PARTITION BY i.employer_id, i.bill_month, i.employee_number, audit
                           ORDER BY n.bill_month DESC, noted_at DESC, note_id DESC) = 1
