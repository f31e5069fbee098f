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
gx AS (SELECT study_id FROM studies WHERE source = 'workbook' AND criteria_layout = 'global'),
grows AS (
  SELECT study_id, row_no, regexp_replace(max(CASE WHEN value = '' THEN NULL ELSE value END) FILTER (WHERE col_no = 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS criterion,
         max(CASE WHEN value = '' THEN NULL ELSE value END) FILTER (WHERE col_no = 2) AS limit_text
  FROM sheet_cells WHERE sheet = 'Criteria' AND col_no IN (1, 2) AND study_id IN (SELECT study_id FROM gx)
  GROUP BY study_id, row_no
),
wbs AS (SELECT study_id, criteria_layout FROM studies WHERE source = 'workbook'),
pres AS (
  SELECT study_id, bool_or(sheet = 'Validation data') AS has_data, bool_or(sheet = 'Info') AS has_info,
         bool_or(sheet = 'Criteria') AS has_crit
  FROM sheet_cells GROUP BY study_id
),
miss AS (
  SELECT study_id, array_to_string(m, ', ') AS missing
  FROM (SELECT study_id, list_filter([CASE WHEN c_index IS NULL THEN 'Index' END, CASE WHEN c_date IS NULL THEN 'Date' END, CASE WHEN c_analyst IS NULL THEN 'Analyst' END, CASE WHEN c_sample IS NULL THEN 'Sample' END, CASE WHEN c_units IS NULL THEN 'Units' END, CASE WHEN c_level IS NULL THEN 'Level' END, CASE WHEN c_notes IS NULL THEN 'Notes' END], lambda x: x IS NOT NULL) AS m FROM lay)
  WHERE len(m) > 0
),
dups AS (SELECT study_id, string_agg(DISTINCT compound, ', ' ORDER BY compound) AS dups FROM dcd WHERE is_duplicate GROUP BY study_id),
ncomp AS (SELECT study_id, count(*) AS n_comp FROM dcd GROUP BY study_id),
lvl AS (
  SELECT DISTINCT r.study_id FROM brow r JOIN good g USING (study_id)
  WHERE (CASE WHEN regexp_full_match(regexp_replace((SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = g.c_level), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace((SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = g.c_level), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace((SELECT b.value FROM body b WHERE b.study_id = r.study_id AND b.row_no = r.row_no AND b.col_no = g.c_level), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) IS NOT NULL
),
dat AS (SELECT DISTINCT study_id FROM wv),
chdr AS (SELECT study_id, count(*) AS n_header FROM sheet_cells WHERE sheet = 'Criteria' AND row_no = 1 AND value IS NOT NULL AND value <> '' GROUP BY study_id),
gbad AS (
  SELECT DISTINCT study_id FROM grows
  WHERE limit_text IS NOT NULL AND regexp_replace(limit_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND (CASE WHEN regexp_full_match(regexp_replace(limit_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(limit_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(limit_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) IS NULL
),
s AS (
  SELECT w.study_id, w.criteria_layout, p.study_id IS NOT NULL AS readable, coalesce(p.has_data, false) AS has_data,
         coalesce(p.has_info, false) AS has_info, coalesce(p.has_crit, false) AS has_crit, m.missing, d.dups,
         coalesce(nc.n_comp, 0) AS n_comp, l.study_id IS NOT NULL AS level_ok, dt.study_id IS NOT NULL AS data_ok,
         coalesce(ch.n_header, 0) AS n_header, gb.study_id IS NOT NULL AS glob_bad
  FROM wbs w LEFT JOIN pres p USING (study_id) LEFT JOIN miss m USING (study_id) LEFT JOIN dups d USING (study_id)
  LEFT JOIN ncomp nc USING (study_id) LEFT JOIN lvl l USING (study_id) LEFT JOIN dat dt USING (study_id)
  LEFT JOIN chdr ch USING (study_id) LEFT JOIN gbad gb USING (study_id)
),
issues AS (
  SELECT study_id, 'unreadable_workbook' AS code, 'error' AS severity, 'workbook has no decodable cells' AS detail FROM s WHERE NOT readable
  UNION ALL SELECT study_id, 'data_sheet_missing', 'error', 'no sheet named ''Validation data''' FROM s WHERE readable AND NOT has_data
  UNION ALL SELECT study_id, 'missing_columns', 'error', 'missing required columns: ' || missing FROM s WHERE has_data AND missing IS NOT NULL
  UNION ALL SELECT study_id, 'duplicate_compounds', 'error', 'compound names repeated after trimming: ' || dups FROM s WHERE has_data AND missing IS NULL AND dups IS NOT NULL
  UNION ALL SELECT study_id, 'no_compounds', 'warning', 'no compound column right of Notes' FROM s WHERE has_data AND missing IS NULL AND dups IS NULL AND n_comp = 0
  UNION ALL SELECT study_id, 'no_valid_levels', 'warning', 'no body row has a numeric level' FROM s WHERE has_data AND missing IS NULL AND dups IS NULL AND NOT level_ok
  UNION ALL SELECT study_id, 'no_valid_data', 'warning', 'no cell has a numeric measurement and level' FROM s WHERE has_data AND missing IS NULL AND dups IS NULL AND n_comp > 0 AND NOT data_ok
  UNION ALL SELECT study_id, 'info_missing', 'warning', 'no sheet named ''Info''' FROM s WHERE readable AND NOT has_info
  UNION ALL SELECT study_id, 'criteria_missing', 'warning', 'no sheet named ''Criteria''' FROM s WHERE readable AND NOT has_crit
  UNION ALL SELECT study_id, 'criteria_malformed', 'warning',
         CASE WHEN criteria_layout IS NULL OR criteria_layout = 'matrix' THEN 'criteria matrix header has fewer than two cells' ELSE 'a global limit is not a number' END
    FROM s WHERE has_crit AND (((criteria_layout IS NULL OR criteria_layout = 'matrix') AND n_header < 2) OR (criteria_layout = 'global' AND glob_bad))
)
SELECT * FROM issues
