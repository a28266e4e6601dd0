"""DuckDB reference queries for the final results of the streaming jobs that do not need a model."""

from tabwright.plans.sql_fragments import (
    DISTINCT_MESSAGES,
    KURTOSIS,
    SKEWNESS,
    STD,
    unpivot_sql,
    outlier_filter_ctes,
)
from tabwright.schema import MEASUREMENTS, TARGETS

OUTLIER_CHECK_RESULTS_SQL = f"""
WITH {outlier_filter_ctes(8)},
breaches AS (
    SELECT message_id, target_name, value
    FROM (
        SELECT message_id, unnest({list(TARGETS)}) AS target_name, unnest([{", ".join(TARGETS)}]) AS value
        FROM {DISTINCT_MESSAGES}
    ) JOIN fences USING (target_name)
    WHERE NOT isnan(value) AND value NOT BETWEEN lower_fence AND upper_fence
    QUALIFY step = min(step) OVER (PARTITION BY message_id))
SELECT message_id, id, target_name IS NULL AS accepted, target_name, value
FROM {DISTINCT_MESSAGES} LEFT JOIN breaches USING (message_id)
"""

MESSAGE_PROFILE_SQL = f"""
SELECT column_name, count(value) AS n, count(*) - count(value) AS missing_count, avg(value) AS mean, {STD} AS std,
       min(value) AS min_value, max(value) AS max_value, {SKEWNESS} AS skewness, {KURTOSIS} AS kurtosis
FROM {unpivot_sql(DISTINCT_MESSAGES, MEASUREMENTS, "column_name")}
GROUP BY ALL
"""
