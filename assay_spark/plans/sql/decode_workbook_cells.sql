-- Reference SQL (DuckDB) over the tables registered as views under their names.
SELECT study_id, sheet, row_no, col_no, value FROM sheet_cells
WHERE value IS NOT NULL AND value <> '' AND study_id IN (SELECT study_id FROM studies WHERE source = 'workbook')
