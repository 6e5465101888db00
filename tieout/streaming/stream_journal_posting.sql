SELECT * FROM medical_journal
