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
)
SELECT study_id, compound, level, mean - level AS bias, uexp FROM summ
