-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH vers AS (
  SELECT result_id, count(DISTINCT loaded_at) AS n_versions, min(loaded_at) AS first_at, max(loaded_at) AS cur_at
  FROM lims_results GROUP BY result_id HAVING count(DISTINCT loaded_at) >= 2
)
SELECT v.result_id, c.study_id, c.compound, f.result_text AS first_text, c.result_text AS current_text,
       v.first_at AS first_loaded_at, v.cur_at AS current_loaded_at, CAST(v.n_versions AS INTEGER) AS n_versions,
       (CASE WHEN regexp_full_match(regexp_replace(c.result_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(c.result_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(c.result_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) - (CASE WHEN regexp_full_match(regexp_replace(f.result_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(f.result_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f.result_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS delta
FROM vers v
JOIN (SELECT DISTINCT ON (result_id, loaded_at) * FROM lims_results) f ON f.result_id = v.result_id AND f.loaded_at = v.first_at
JOIN (SELECT DISTINCT ON (result_id, loaded_at) * FROM lims_results) c ON c.result_id = v.result_id AND c.loaded_at = v.cur_at
