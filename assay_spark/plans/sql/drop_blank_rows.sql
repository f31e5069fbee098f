-- Reference SQL (DuckDB) over the tables registered as views under their names.
SELECT study_id, sheet, row_no, CAST(count(*) AS INTEGER) AS n_cells FROM sheet_cells
WHERE sheet IN ('Info', 'Criteria') AND value IS NOT NULL AND value <> '' GROUP BY study_id, sheet, row_no
