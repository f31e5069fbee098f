-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH hc AS (
  SELECT study_id, col_no, value FROM sheet_cells
  WHERE sheet = 'Validation data' AND row_no = 1 AND value IS NOT NULL AND value <> ''
),
body AS (
  SELECT study_id, row_no, col_no, CASE WHEN value = '' THEN NULL ELSE value END AS value
  FROM sheet_cells WHERE sheet = 'Validation data' AND row_no > 1
),
brow AS (SELECT DISTINCT study_id, row_no FROM body)
SELECT r.study_id, r.row_no, h.col_no, h.value AS header, b.value
FROM brow r JOIN hc h USING (study_id)
LEFT JOIN body b ON b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = h.col_no
WHERE r.study_id IN (SELECT study_id FROM studies WHERE source = 'workbook')
