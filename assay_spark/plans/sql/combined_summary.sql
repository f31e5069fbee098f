-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) AS rn FROM lims_results
  ) WHERE rn = 1
),
parsed AS (
  SELECT result_id, study_id, row_no, regexp_replace(compound, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS compound, compound_pos,
         (CASE WHEN regexp_full_match(regexp_replace(level_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(level_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(level_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS level, (CASE WHEN regexp_full_match(regexp_replace(result_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(result_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(result_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS measurement,
         analyst, sample_type, analysis_date, units, level_text, result_text
  FROM cur
),
valid AS (SELECT * FROM parsed WHERE level IS NOT NULL AND measurement IS NOT NULL),
stats AS (
  SELECT study_id, compound, level, avg(measurement) AS mean, stddev_samp(measurement) AS sd,
         min(measurement) AS min, max(measurement) AS max, count(*) AS n, min(compound_pos) AS cpos
  FROM valid GROUP BY study_id, compound, level
),
summ AS (
  SELECT *, (CASE WHEN isfinite(100 * (sd / NULLIF(mean, 0))) THEN 100 * (sd / NULLIF(mean, 0)) END) AS rsd_pct, (CASE WHEN isfinite(100 * (mean / NULLIF(level, 0))) THEN 100 * (mean / NULLIF(level, 0)) END) AS recovery_pct,
         (CASE WHEN isfinite(100 * (uexp / NULLIF(level, 0))) THEN 100 * (uexp / NULLIF(level, 0)) END) AS uexp_pct
  FROM (SELECT *, (CASE WHEN isfinite(2 * sqrt(sd * sd + (mean - level) * (mean - level))) THEN 2 * sqrt(sd * sd + (mean - level) * (mean - level)) END) AS uexp FROM stats)
),
hc AS (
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
dcd AS (SELECT *, count(*) OVER (PARTITION BY study_id, compound) > 1 AS is_duplicate FROM dc),
good AS (SELECT * FROM complete WHERE study_id NOT IN (SELECT study_id FROM dcd WHERE is_duplicate)),
body AS (
  SELECT study_id, row_no, col_no, CASE WHEN value = '' THEN NULL ELSE value END AS value
  FROM sheet_cells WHERE sheet = 'Validation data' AND row_no > 1
),
brow AS (SELECT DISTINCT study_id, row_no FROM body),
unp AS (
  SELECT r.study_id, r.row_no, d.compound, d.compound_pos, (SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = g.c_index) AS sample_index, (SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = g.c_date) AS analysis_date, (SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = g.c_analyst) AS analyst, (SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = g.c_sample) AS sample_type, (SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = g.c_units) AS units, (SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = g.c_notes) AS notes, (SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = g.c_level) AS level_text,
         (SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = d.col_no) AS raw_value
  FROM brow r JOIN good g USING (study_id) JOIN dcd d USING (study_id)
),
wvalid AS (
  SELECT study_id, compound, compound_pos, (CASE WHEN regexp_full_match(regexp_replace(level_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(level_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(level_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS level, (CASE WHEN regexp_full_match(regexp_replace(raw_value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(raw_value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(raw_value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS measurement, analyst, sample_type
  FROM unp
),
wv AS (SELECT * FROM wvalid WHERE level IS NOT NULL AND measurement IS NOT NULL),
wall AS (
  SELECT study_id, compound, level, avg(measurement) AS mean, stddev_samp(measurement) AS sd,
         min(measurement) AS min, max(measurement) AS max, count(*) AS n
  FROM wv GROUP BY study_id, compound, level
),
wsall AS (
  SELECT *, (CASE WHEN isfinite(100 * (sd / NULLIF(mean, 0))) THEN 100 * (sd / NULLIF(mean, 0)) END) AS rsd_pct, (CASE WHEN isfinite(100 * (mean / NULLIF(level, 0))) THEN 100 * (mean / NULLIF(level, 0)) END) AS recovery_pct, (CASE WHEN isfinite(100 * (uexp / NULLIF(level, 0))) THEN 100 * (uexp / NULLIF(level, 0)) END) AS uexp_pct
  FROM (SELECT *, (CASE WHEN isfinite(2 * sqrt(sd * sd + (mean - level) * (mean - level))) THEN 2 * sqrt(sd * sd + (mean - level) * (mean - level)) END) AS uexp FROM wall)
)
SELECT study_id, 'lims' AS source, compound, level, mean, sd, min, max, n, rsd_pct, recovery_pct, uexp, uexp_pct FROM summ
UNION ALL
SELECT study_id, 'workbook' AS source, compound, level, mean, sd, min, max, n, rsd_pct, recovery_pct, uexp, uexp_pct FROM wsall
