-- Reference SQL (DuckDB) over the tables registered as views under their names.
SELECT study_id, row_no, max(value) FILTER (WHERE col_no = 1) AS property, max(value) FILTER (WHERE col_no = 2) AS value
FROM sheet_cells WHERE sheet = 'Info' AND col_no IN (1, 2) AND value IS NOT NULL AND value <> ''
GROUP BY study_id, row_no
