SELECT certificate_id, notice_id, revision, died_at::DATE AS died_on, line
FROM current_notices
WHERE kind <> 'void'
