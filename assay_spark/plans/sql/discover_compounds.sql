-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH hc AS (
  SELECT study_id, col_no, value FROM sheet_cells
  WHERE sheet = 'Validation data' AND row_no = 1 AND value IS NOT NULL AND value <> ''
),
nh AS (
  SELECT study_id, required_name, arg_max(col_no, col_no) AS col_no, arg_max(value, col_no) AS raw_header
  FROM (SELECT *, CASE WHEN lower(regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'index' THEN 'Index' WHEN lower(regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'date' THEN 'Date' WHEN lower(regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'analyst' THEN 'Analyst' WHEN lower(regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'sample' THEN 'Sample' WHEN lower(regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'units' THEN 'Units' WHEN lower(regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'level' THEN 'Level' WHEN lower(regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'notes' THEN 'Notes' END AS required_name FROM hc) WHERE required_name IS NOT NULL
  GROUP BY study_id, required_name
),
dss AS (SELECT DISTINCT study_id FROM sheet_cells WHERE sheet = 'Validation data'),
lay AS (
  SELECT d.study_id, max(nh.col_no) FILTER (WHERE nh.required_name = 'Index') AS c_index, max(nh.col_no) FILTER (WHERE nh.required_name = 'Date') AS c_date, max(nh.col_no) FILTER (WHERE nh.required_name = 'Analyst') AS c_analyst, max(nh.col_no) FILTER (WHERE nh.required_name = 'Sample') AS c_sample, max(nh.col_no) FILTER (WHERE nh.required_name = 'Units') AS c_units, max(nh.col_no) FILTER (WHERE nh.required_name = 'Level') AS c_level, max(nh.col_no) FILTER (WHERE nh.required_name = 'Notes') AS c_notes
  FROM dss d LEFT JOIN nh USING (study_id) GROUP BY d.study_id
),
complete AS (SELECT * FROM lay WHERE c_index IS NOT NULL AND c_date IS NOT NULL AND c_analyst IS NOT NULL AND c_sample IS NOT NULL AND c_units IS NOT NULL AND c_level IS NOT NULL AND c_notes IS NOT NULL),
dc AS (
  SELECT h.study_id, h.col_no,
         CAST(row_number() OVER (PARTITION BY h.study_id ORDER BY h.col_no) AS INTEGER) AS compound_pos,
         regexp_replace(h.value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS compound
  FROM hc h JOIN complete c USING (study_id)
  WHERE h.col_no > c.c_notes AND regexp_replace(h.value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND lower(regexp_replace(h.value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('index', 'date', 'analyst', 'sample', 'units', 'level', 'notes')
),
dcd AS (SELECT *, count(*) OVER (PARTITION BY study_id, compound) > 1 AS is_duplicate FROM dc)
SELECT study_id, col_no, compound_pos, compound, is_duplicate FROM dcd
