"""DuckDB reference queries for the table-to-table jobs in ``ingest``."""

from tabwright.plans.sql_fragments import FEATURES_NAN_AS_NULL, TARGETS_NAN_AS_NULL

EXPORTED_SAMPLES_SQL = f"SELECT id, {FEATURES_NAN_AS_NULL}, {TARGETS_NAN_AS_NULL}, site_id FROM train_samples"

MERGED_SAMPLES_SQL = f"""
WITH winners AS (
    SELECT *, if(id IN (SELECT id FROM train_samples), 'updated', 'inserted') AS outcome
    FROM sample_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1)
SELECT id, outcome, message_id, {FEATURES_NAN_AS_NULL}, {TARGETS_NAN_AS_NULL}
FROM (FROM winners UNION ALL BY NAME SELECT *, 'kept' AS outcome FROM train_samples ANTI JOIN winners USING (id))
"""
