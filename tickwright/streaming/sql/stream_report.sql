SELECT * FROM $symbol_reports
