"""DuckDB reference queries for the jobs in ``exploration``."""

from tabwright.plans.sql_fragments import (
    IS_CONSTANT,
    KURTOSIS,
    SKEWNESS,
    STD,
    SUMMARY_STATS,
    box_plots,
    unpivot_sql,
    histogram_sql,
)
from tabwright.schema import FEATURES, MEASUREMENTS, TARGETS

_UNPIVOTED_TARGETS = unpivot_sql("train_samples", TARGETS)
_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)

_Z_SCORE = """
    CASE WHEN min(value) OVER same_target = max(value) OVER same_target THEN value * 0
    ELSE (value - avg(value) OVER same_target) / stddev_pop(value) OVER same_target END"""

_LOG_STAGES_CTES = f"""
    raw AS (SELECT id, target_name, 'raw' AS stage, value FROM {_UNPIVOTED_TARGETS}),
    logged AS (SELECT id, target_name, 'log' AS stage, CASE WHEN value > -1 THEN ln(1 + value) END AS value FROM raw),
    stages AS (
        FROM raw UNION ALL FROM logged UNION ALL
        SELECT id, target_name, 'standardized', {_Z_SCORE} FROM logged WINDOW same_target AS (PARTITION BY target_name))
"""


def _diagnosis_sql(relation: str, group_col: str) -> str:
    percentiles = ", ".join(
        f"quantile_cont(value, {percentile / 100}) AS p{percentile}"
        for percentile in _PERCENTILES
    )
    return f"""(
        WITH figures AS (
            SELECT {group_col}, count(value) AS n, count(*) - count(value) AS missing_count, avg(value) AS mean,
                   {STD} AS std, min(value) AS min_value, max(value) AS max_value, {SKEWNESS} AS skewness,
                   {KURTOSIS} AS kurtosis, {percentiles},
                   p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence
            FROM {relation} GROUP BY {group_col} HAVING n > 0)
        SELECT figures.*,
               count(*) FILTER (value < lower_fence OR value > upper_fence) AS outliers_count,
               count(*) FILTER (std > 0 AND abs(value - mean) > 3 * std * sqrt((n - 1) / n)) AS z_outliers_count
        FROM figures JOIN {relation} USING ({group_col})
        GROUP BY ALL
    )"""


TARGET_SUMMARY_SQL = f"""
WITH raw AS (SELECT target_name, 'raw' AS stage, value FROM {_UNPIVOTED_TARGETS}),
stages AS (
    FROM raw UNION ALL
    SELECT target_name, 'standardized', {_Z_SCORE} FROM raw WINDOW same_target AS (PARTITION BY target_name))
SELECT * REPLACE (if(stage = 'standardized' AND n > 0, 0, mean) AS mean)
FROM (
    SELECT target_name, stage, count(value) AS n, count(*) - count(value) AS missing_count, {SUMMARY_STATS}
    FROM stages GROUP BY ALL)
"""

TARGET_DIAGNOSIS_SQL = f"""
SELECT target_name, title, n, missing_count, 100 * missing_count / (n + missing_count) AS missing_pct, mean,
       p50 AS median, std, min_value, max_value, skewness, kurtosis, outliers_count,
       100 * outliers_count / n AS outliers_pct, z_outliers_count, 100 * z_outliers_count / n AS z_outliers_pct,
       p1, p5, p95, p99
FROM {_diagnosis_sql(_UNPIVOTED_TARGETS, "target_name")} LEFT JOIN target_titles USING (target_name)
"""

FEATURE_DIAGNOSIS_SQL = f"SELECT * FROM {_diagnosis_sql(unpivot_sql('train_samples', FEATURES, 'feature_name'), 'feature_name')}"

LOG_SHAPE_SUMMARY_SQL = f"""
WITH {_LOG_STAGES_CTES},
shapes AS (
    SELECT target_name, stage, count(*) FILTER (value <= -1) AS out_of_domain, avg(value) AS mean,
           {SKEWNESS} AS skewness, {KURTOSIS} AS kurtosis
    FROM stages GROUP BY ALL)
SELECT target_name, title, r.out_of_domain, r.mean AS raw_mean, r.skewness AS raw_skewness, r.kurtosis AS raw_kurtosis,
       l.mean AS log_mean, l.skewness AS log_skewness, l.kurtosis AS log_kurtosis,
       abs(l.mean) * 0 AS standardized_mean, l.skewness AS standardized_skewness, l.kurtosis AS standardized_kurtosis
FROM shapes AS r JOIN shapes AS l USING (target_name) LEFT JOIN target_titles USING (target_name)
WHERE r.stage = 'raw' AND l.stage = 'log'
"""

TARGET_CORRELATIONS_SQL = f"""
SELECT a.target_name AS target_a, b.target_name AS target_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'nan') AS r
FROM {_UNPIVOTED_TARGETS} AS a JOIN {_UNPIVOTED_TARGETS} AS b USING (id)
GROUP BY ALL
"""

COLUMN_HISTOGRAMS_SQL = f"""
SELECT * FROM {histogram_sql(unpivot_sql("train_samples", MEASUREMENTS, "column_name"), "column_name", 50)}
"""

STAGE_HISTOGRAMS_SQL = f"WITH {_LOG_STAGES_CTES} SELECT * FROM {histogram_sql('stages', 'target_name, stage', 30)}"

NORMAL_CURVES_SQL = f"""
WITH {_LOG_STAGES_CTES},
shapes AS (
    SELECT target_name, stage,
           if(stage = 'standardized', -4, min(value)) AS low, if(stage = 'standardized', 4, max(value)) AS high,
           if(stage = 'standardized', 0, avg(value)) AS mean, if(stage = 'standardized', 1, {STD}) AS std
    FROM stages GROUP BY target_name, stage HAVING NOT {IS_CONSTANT}),
points AS (
    SELECT *, low + point_no * ((high - low) / 99) AS x,
           exp(-0.5 * pow((x - mean) / std, 2)) / (std * sqrt(2 * pi())) AS height
    FROM (SELECT *, unnest(range(100))::INTEGER AS point_no FROM shapes))
SELECT target_name, stage, point_no, x, if(height < 1e-300, 0, height) AS density FROM points
"""

STAGE_BOX_PLOTS_SQL = f"""
WITH {_LOG_STAGES_CTES}
SELECT target_name, stage, n, q1, median, q3, whisker_low, whisker_high, below_count, above_count
FROM {box_plots("stages", "target_name, stage")} WHERE n > 0
"""

SITE_SUMMARY_SQL = f"""
SELECT site_id, target_name, count(*) AS n, {SUMMARY_STATS} FROM {_UNPIVOTED_TARGETS} WHERE value IS NOT NULL GROUP BY ALL
"""
