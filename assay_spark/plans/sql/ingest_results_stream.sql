-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) AS rn FROM lims_results
  ) WHERE rn = 1
)
SELECT result_id, study_id, compound, level_text, result_text, loaded_at FROM cur
