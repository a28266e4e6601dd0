"""DuckDB reference queries for the jobs in ``preparation``."""

from tabwright.plans.sql_fragments import (
    DISTINCT_MESSAGES,
    FEATURE_LIST,
    IS_CONSTANT,
    unpivot_sql,
)
from tabwright.schema import FEATURES, TARGETS

_UNPIVOTED_TARGETS = unpivot_sql("train_samples", TARGETS)
_UNPIVOTED_TRAIN_FEATURES = unpivot_sql("train_samples", FEATURES, "feature_name")
_UNPIVOTED_TEST_FEATURES = unpivot_sql("test_samples", FEATURES, "feature_name")
_FEATURE_POSITION = f"list_position({list(FEATURES)}, feature_name)"

_SPLIT_EXPR = """
    if(row_number() OVER (ORDER BY md5('42:' || id), id) <= ceil(count(*) OVER () / 5), 'validation', 'train')"""

_IMPUTED_COLUMNS = f"""
    fill_value,
    len([cell FOR cell IN {FEATURE_LIST} IF cell IS NULL OR isnan(cell)])::INTEGER AS filled_count,
    [if(isinf(cell), sign(cell) * 1.7976931348623157e308, if(isfinite(cell), cell, fill_value))
     FOR cell IN {FEATURE_LIST}] AS features"""

_TRANSFORM_CTES = f"""
    labels AS (
        SELECT *, if(min(value) OVER (PARTITION BY target_name) <= 0, 'log1p', 'log') AS log_kind,
               ln(value + if(log_kind = 'log1p', 1, 0)) AS logged
        FROM {_UNPIVOTED_TARGETS} WHERE value > -1),
    transforms AS (
        SELECT target_name, log_kind, avg(logged) AS target_mean,
               if({IS_CONSTANT}, 1, stddev_pop(logged)) AS target_scale, min(value) AS raw_min, max(value) AS raw_max,
               avg(value) AS raw_mean, stddev_pop(value) AS raw_std,
               (min(logged) - target_mean) / target_scale AS normalized_min,
               (max(logged) - target_mean) / target_scale AS normalized_max
        FROM labels GROUP BY target_name, log_kind)
"""

SPLIT_SQL = f"SELECT id, {_SPLIT_EXPR} AS split FROM train_samples"

TRAINING_SET_SQL = f"""
WITH {_TRANSFORM_CTES}
SELECT id, {_SPLIT_EXPR} AS split, (logged - target_mean) / target_scale AS label,
       [if(isfinite(cell), cell, fill_value) FOR cell IN {FEATURE_LIST}] AS features
FROM labels JOIN transforms USING (target_name) JOIN train_samples USING (id),
     (SELECT median(value) AS fill_value FROM {_UNPIVOTED_TRAIN_FEATURES})
WHERE target_name = 'x11_mean'
"""

SHORTLISTED_FEATURES_SQL = f"""
WITH listed AS (SELECT * FROM feature_shortlists WHERE target_name = 'x11_mean' ORDER BY list_place LIMIT 20),
chosen AS (SELECT {_FEATURE_POSITION} AS place, min(list_place) AS list_place FROM listed GROUP BY ALL)
SELECT id, x11_mean, [if(isnan(cell), NULL, cell) FOR cell IN list_select({FEATURE_LIST}, places)] AS features
FROM train_samples, (SELECT list(place ORDER BY list_place) AS places FROM chosen WHERE place IS NOT NULL)
WHERE NOT isnan(x11_mean)
"""

IMPUTED_MESSAGES_SQL = f"""
SELECT message_id, id, {_IMPUTED_COLUMNS}
FROM {DISTINCT_MESSAGES}, (SELECT median(value) AS fill_value FROM {_UNPIVOTED_TRAIN_FEATURES})
"""

IMPUTED_TEST_SAMPLES_SQL = f"""
SELECT id, {_IMPUTED_COLUMNS} FROM test_samples, (SELECT median(value) AS fill_value FROM {_UNPIVOTED_TEST_FEATURES})
"""

STANDARDIZED_TEST_FEATURES_SQL = f"""
SELECT id, list((value - mean) / scale ORDER BY place) AS features
FROM {_UNPIVOTED_TEST_FEATURES} JOIN (
    SELECT feature_name, {_FEATURE_POSITION} AS place, coalesce(avg(value), 0) AS mean,
           if(NOT {IS_CONSTANT}, stddev_pop(value), 1) AS scale
    FROM {_UNPIVOTED_TRAIN_FEATURES} GROUP BY feature_name
) USING (feature_name)
GROUP BY id
"""

RANGE_SCALED_FEATURES_SQL = f"""
SELECT id, list((value - low) / nullif(high - low, 0) ORDER BY place) AS features
FROM {_UNPIVOTED_TRAIN_FEATURES} JOIN (
    SELECT feature_name, {_FEATURE_POSITION} AS place, min(value) AS low, max(value) AS high
    FROM {_UNPIVOTED_TRAIN_FEATURES} GROUP BY feature_name
) USING (feature_name)
GROUP BY id
"""

TARGET_LOGARITHMS_SQL = f"""
SELECT id, target_name, min(value) OVER (PARTITION BY target_name) <= 0 AS shifted,
       CASE WHEN value > -1 THEN ln(value + if(shifted, 1, 0)) END AS ln_value,
       CASE WHEN value > -1 THEN log10(value + if(shifted, 1, 0)) END AS log10_value,
       CASE WHEN value > -1 THEN ln(value + 1) END AS log1p_value
FROM {_UNPIVOTED_TARGETS} WHERE value IS NOT NULL
"""

TARGET_TRANSFORMS_SQL = f"""
WITH {_TRANSFORM_CTES}
SELECT * FROM (
    SELECT target_name, count(*) FILTER (value > -1) AS n, count(*) FILTER (value <= -1) AS out_of_domain,
           count(*) FILTER (value > -1 AND value <= 0) AS nonpositive_count
    FROM {_UNPIVOTED_TARGETS} GROUP BY ALL
) LEFT JOIN transforms USING (target_name)
"""

NORMALIZED_HOLDOUT_SQL = f"""
WITH {_TRANSFORM_CTES}
SELECT id, target_name, log_kind, value,
       CASE WHEN value + shift > 0 THEN (ln(value + shift) - target_mean) / target_scale END AS normalized,
       CASE WHEN value + shift > 0 THEN value END AS restored
FROM {unpivot_sql("holdout_samples", TARGETS)}
JOIN (SELECT *, if(log_kind = 'log1p', 1, 0) AS shift FROM transforms) USING (target_name)
WHERE value IS NOT NULL
"""
