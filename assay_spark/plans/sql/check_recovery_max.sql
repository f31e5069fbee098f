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
lim AS (
  SELECT study_id, regexp_replace(compound, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS compound, (CASE WHEN regexp_full_match(regexp_replace(level_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(level_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(level_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS level, regexp_replace(criterion, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS criterion,
         (CASE WHEN regexp_full_match(regexp_replace(limit_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(limit_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(limit_text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS limit_value, row_no, limit_id
  FROM acceptance_limits WHERE limit_text IS NOT NULL AND criterion IS NOT NULL
),
limp AS (SELECT * FROM lim WHERE level IS NOT NULL),
res AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY study_id, compound, level, criterion
                                 ORDER BY row_no DESC, limit_id DESC) AS rn FROM limp
  ) WHERE rn = 1
),
lw AS (
  SELECT study_id, compound, level,
         max(limit_value) FILTER (WHERE criterion = '%RSD max') AS rsd_max,
         max(limit_value) FILTER (WHERE criterion = 'Mean % Recovery max') AS recovery_max,
         max(limit_value) FILTER (WHERE criterion = 'Mean % Recovery min') AS recovery_min,
         max(limit_value) FILTER (WHERE criterion = '%Uexp (k=2) max') AS uexp_max
  FROM res GROUP BY study_id, compound, level
),
rep AS (
  SELECT s.*, CASE WHEN l.rsd_max IS NULL THEN 'N/A' WHEN s.rsd_pct IS NULL THEN 'FAIL' WHEN s.rsd_pct <= l.rsd_max THEN 'PASS' ELSE 'FAIL' END AS rsd_check, CASE WHEN l.recovery_max IS NULL THEN 'N/A' WHEN s.recovery_pct IS NULL THEN 'FAIL' WHEN s.recovery_pct <= l.recovery_max THEN 'PASS' ELSE 'FAIL' END AS recovery_max_check, CASE WHEN l.recovery_min IS NULL THEN 'N/A' WHEN s.recovery_pct IS NULL THEN 'FAIL' WHEN s.recovery_pct >= l.recovery_min THEN 'PASS' ELSE 'FAIL' END AS recovery_min_check, CASE WHEN l.uexp_max IS NULL THEN 'N/A' WHEN s.uexp_pct IS NULL THEN 'FAIL' WHEN s.uexp_pct <= l.uexp_max THEN 'PASS' ELSE 'FAIL' END AS uexp_check
  FROM summ s LEFT JOIN lw l USING (study_id, compound, level)
),
rep2 AS (
  SELECT *, CASE WHEN 'FAIL' IN (rsd_check, recovery_max_check, recovery_min_check, uexp_check) THEN 'FAIL' ELSE 'PASS' END AS overall_status FROM rep
)
SELECT s.study_id, s.compound, s.level, s.recovery_pct AS metric, l.recovery_max AS "limit", s.recovery_max_check AS verdict
FROM rep s LEFT JOIN lw l USING (study_id, compound, level)
