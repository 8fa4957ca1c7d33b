SELECT line_id, file_name, year, reason, line FROM records WHERE is_overdose AND reason IS NOT NULL
