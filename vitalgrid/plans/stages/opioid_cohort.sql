SELECT line_id, year, underlying, contributing FROM records WHERE is_opioid
