"""DuckDB reference queries for the jobs in ``cleaning``."""

from tabwright.operators.outliers import STRENGTHS
from tabwright.plans.sql_fragments import (
    IS_CONSTANT,
    QUARTILES,
    TARGETS_NAN_AS_NULL,
    box_plots,
    unpivot_sql,
    outlier_filter_ctes,
    histogram_sql,
)
from tabwright.schema import TARGETS

_UNPIVOTED_TARGETS = unpivot_sql("train_samples", TARGETS)

_TARGETS_WITH_FENCES = f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {_UNPIVOTED_TARGETS} JOIN (SELECT target_name, {QUARTILES} FROM {_UNPIVOTED_TARGETS} GROUP BY ALL) USING (target_name)
)"""

_REMOVED_ROWS_CTES = f"""
    {outlier_filter_ctes(8)},
    removed_rows AS (
        SELECT id, step, target_name, raw AS value
        FROM {_UNPIVOTED_TARGETS} JOIN fences USING (target_name)
        WHERE raw NOT BETWEEN lower_fence AND upper_fence
        QUALIFY step = min(step) OVER (PARTITION BY id))
"""

_FILTER_STAGES_CTES = f"""
    {outlier_filter_ctes(8)},
    stages AS (
        SELECT *, 'before' AS stage FROM {_UNPIVOTED_TARGETS} UNION ALL SELECT *, 'after' FROM {unpivot_sql("kept", TARGETS)})
"""

FILTERED_SAMPLES_SQL = (
    f"WITH {outlier_filter_ctes(8)} SELECT id, {TARGETS_NAN_AS_NULL} FROM kept"
)

SINGLE_TARGET_FILTERED_SQL = f"""
SELECT id, raw AS x18_mean FROM {_TARGETS_WITH_FENCES}
WHERE target_name = 'x18_mean' AND coalesce(raw BETWEEN lower_fence AND upper_fence, true)
"""

IQR_OUTLIERS_SQL = f"""
SELECT id, target_name, value, lower_fence, upper_fence FROM {_TARGETS_WITH_FENCES}
WHERE value NOT BETWEEN lower_fence AND upper_fence
"""

Z_SCORE_OUTLIERS_SQL = f"""
SELECT id, target_name, value, (value - mean) / deviation AS z
FROM {_UNPIVOTED_TARGETS} JOIN (
    SELECT target_name, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM {_UNPIVOTED_TARGETS} GROUP BY ALL HAVING NOT {IS_CONSTANT}
) USING (target_name)
WHERE abs(z) > 3
"""

REMOVED_VALUES_SQL = f"WITH {_REMOVED_ROWS_CTES} SELECT * FROM removed_rows"

FILTER_STEPS_SQL = f"""
WITH {_REMOVED_ROWS_CTES},
counts AS (
    SELECT fences.*, count(raw) AS value_count,
           count(*) FILTER (fate.step = fences.step) AS removed,
           count(*) FILTER (fate.step IS DISTINCT FROM fences.step) AS remaining,
           list(raw ORDER BY id) FILTER (fate.step = fences.step) AS removed_values
    FROM {_UNPIVOTED_TARGETS} JOIN fences USING (target_name) LEFT JOIN removed_rows AS fate USING (id)
    WHERE fate.step IS NULL OR fate.step >= fences.step
    GROUP BY ALL)
SELECT step, target_name, title, value_count, removed, 100 * removed / greatest(value_count, 1) AS removed_pct,
       remaining, lower_fence, upper_fence, coalesce(removed_values[:5], []) AS examples
FROM counts LEFT JOIN target_titles USING (target_name)
"""

RETENTION_SQL = " UNION ALL ".join(f"""(
        WITH {outlier_filter_ctes(multiplier)}
        SELECT '{strength}' AS strength, {multiplier}::DOUBLE AS multiplier, rows_before, rows_after,
               rows_before - rows_after AS rows_removed, 100 * rows_after / nullif(rows_before, 0) AS retention_pct
        FROM (SELECT (SELECT count(*) FROM kept_0) AS rows_before, (SELECT count(*) FROM kept) AS rows_after)
    )""" for strength, multiplier in STRENGTHS.items())

FILTER_SUMMARY_SQL = f"""
WITH {_FILTER_STAGES_CTES},
flags AS (
    SELECT target_name, if(min(value) = 0, max(value) > 0, max(value) / min(value) > 1000) AS wide_range
    FROM {_UNPIVOTED_TARGETS} GROUP BY ALL)
SELECT * EXCLUDE (below_count, above_count)
FROM {box_plots("stages", "target_name, stage")} JOIN flags USING (target_name)
"""

FILTER_HISTOGRAMS_SQL = f"WITH {_FILTER_STAGES_CTES} SELECT * FROM {histogram_sql('stages', 'target_name, stage', 50)}"
