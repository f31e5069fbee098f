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
pts AS (
  SELECT result_id, study_id, compound, level, analyst, analysis_date, sample_type, measurement,
         (CASE WHEN isfinite(100 * (measurement / NULLIF(level, 0))) THEN 100 * (measurement / NULLIF(level, 0)) END) AS recovery_pct
  FROM valid
),
points AS (SELECT * FROM pts WHERE recovery_pct IS NOT NULL),
rk AS (
  SELECT study_id, compound, level, recovery_pct AS r,
         row_number() OVER (PARTITION BY study_id, compound, level ORDER BY recovery_pct) AS k,
         count(*) OVER (PARTITION BY study_id, compound, level) AS n
  FROM points
),
qv AS (
  SELECT study_id, compound, level, n, min(r) AS min, max(r) AS max,
         max(r) FILTER (WHERE k = floor(least(greatest(n * 0.25 + 0.5, 1.0), n))) AS q1_lo,
         max(r) FILTER (WHERE k = least(floor(least(greatest(n * 0.25 + 0.5, 1.0), n)) + 1, n)) AS q1_hi,
         least(greatest(n * 0.25 + 0.5, 1.0), n) - floor(least(greatest(n * 0.25 + 0.5, 1.0), n)) AS q1_f,
         max(r) FILTER (WHERE k = floor(least(greatest(n * 0.5 + 0.5, 1.0), n))) AS median_lo,
         max(r) FILTER (WHERE k = least(floor(least(greatest(n * 0.5 + 0.5, 1.0), n)) + 1, n)) AS median_hi,
         least(greatest(n * 0.5 + 0.5, 1.0), n) - floor(least(greatest(n * 0.5 + 0.5, 1.0), n)) AS median_f,
         max(r) FILTER (WHERE k = floor(least(greatest(n * 0.75 + 0.5, 1.0), n))) AS q3_lo,
         max(r) FILTER (WHERE k = least(floor(least(greatest(n * 0.75 + 0.5, 1.0), n)) + 1, n)) AS q3_hi,
         least(greatest(n * 0.75 + 0.5, 1.0), n) - floor(least(greatest(n * 0.75 + 0.5, 1.0), n)) AS q3_f
  FROM rk GROUP BY study_id, compound, level, n
),
qs AS (
  SELECT study_id, compound, level, n, min, max,
         q1_lo + q1_f * (q1_hi - q1_lo) AS q1, median_lo + median_f * (median_hi - median_lo) AS median,
         q3_lo + q3_f * (q3_hi - q3_lo) AS q3
  FROM qv
),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM qs),
box AS (
  SELECT f.study_id, f.compound, f.level, f.n, f.min, f.q1, f.median, f.q3, f.max,
         least(f.q1, min(p.recovery_pct) FILTER (WHERE p.recovery_pct >= f.lf)) AS whisker_low,
         greatest(f.q3, max(p.recovery_pct) FILTER (WHERE p.recovery_pct <= f.uf)) AS whisker_high,
         count(*) FILTER (WHERE p.recovery_pct < f.lf OR p.recovery_pct > f.uf) AS n_outliers
  FROM fences f JOIN points p USING (study_id, compound, level)
  GROUP BY f.study_id, f.compound, f.level, f.n, f.min, f.q1, f.median, f.q3, f.max
),
flagged AS (
  SELECT p.result_id, p.study_id, p.compound, p.level, p.analyst, p.analysis_date, p.sample_type, p.recovery_pct,
         (p.recovery_pct < f.lf OR p.recovery_pct > f.uf) AS is_outlier
  FROM points p JOIN fences f USING (study_id, compound, level)
)
SELECT study_id, compound, analyst, count(*) AS n_points, count(*) FILTER (WHERE is_outlier) AS n_outliers,
       count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_share
FROM flagged GROUP BY study_id, compound, analyst
