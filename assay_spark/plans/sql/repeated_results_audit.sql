-- Reference SQL (DuckDB) over the tables registered as views under their names.
WITH d AS (SELECT study_id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM lims_results) GROUP BY study_id),
v AS (SELECT study_id, count(*) AS n_corrected FROM (SELECT study_id, result_id FROM lims_results GROUP BY study_id, result_id HAVING count(DISTINCT loaded_at) >= 2) GROUP BY study_id)
SELECT l.study_id, count(*) AS n_rows, count(DISTINCT l.result_id) AS n_results, count(*) - any_value(d.n_distinct_rows) AS n_exact_repeats,
       coalesce(any_value(v.n_corrected), 0) AS n_corrected, max(l.loaded_at) AS last_loaded_at
FROM lims_results l JOIN d USING (study_id) LEFT JOIN v USING (study_id) GROUP BY l.study_id
