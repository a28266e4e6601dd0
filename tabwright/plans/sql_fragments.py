"""SQL fragments shared by the DuckDB reference queries in the ``*_sql`` modules.

No job runs this SQL. It is an independent reference implementation that the tests compare the Spark jobs against.
"""

from __future__ import annotations

from collections.abc import Sequence

from tabwright.schema import FEATURES, TARGETS

IS_CONSTANT = "min(value) = max(value)"
STD = f"CASE WHEN count(value) > 1 AND {IS_CONSTANT} THEN 0 ELSE stddev_samp(value) END"
SKEWNESS = f"CASE WHEN count(value) < 3 THEN NULL WHEN {IS_CONSTANT} THEN 0 ELSE skewness(value) END"
KURTOSIS = f"CASE WHEN count(value) < 4 THEN NULL WHEN {IS_CONSTANT} THEN 0 ELSE kurtosis(value) END"
QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"
SUMMARY_STATS = f"avg(value) AS mean, {STD} AS std, min(value) AS min_value, {QUARTILES}, max(value) AS max_value"

FEATURE_LIST = f"[{', '.join(FEATURES)}]"
FEATURES_NAN_AS_NULL = (
    f"[if(isnan(cell), NULL, cell) FOR cell IN {FEATURE_LIST}] AS features"
)
TARGETS_NAN_AS_NULL = ", ".join(
    f"if(isnan({target}), NULL, {target}) AS {target}" for target in TARGETS
)
DISTINCT_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM sample_feed)"


def unpivot_sql(
    table: str, columns: Sequence[str], name_col: str = "target_name"
) -> str:
    """Build a subquery that unpivots ``columns`` to long format.

    Each row has ``id``, ``site_id``, the source column name, ``raw`` (null for NaN) and ``value`` (null unless finite).
    """
    return f"""(
        SELECT * EXCLUDE (cell), if(isnan(cell), NULL, cell) AS raw, if(isfinite(cell), cell, NULL) AS value
        FROM (
            SELECT id, site_id, unnest({list(columns)}) AS {name_col}, unnest([{", ".join(columns)}]) AS cell FROM {table})
    )"""


def outlier_filter_ctes(multiplier: float) -> str:
    """Build the sequential IQR outlier filter's CTEs: ``fences`` (bounds per step) and ``kept`` (remaining rows)."""
    ctes = [f"kept_0 AS (SELECT id, site_id, {', '.join(TARGETS)} FROM train_samples)"]
    for step, target in enumerate(TARGETS, start=1):
        ctes.append(
            f"""
            fence_{step} AS MATERIALIZED (
                SELECT {step} AS step, '{target}' AS target_name,
                       q1 - {multiplier} * (q3 - q1) AS lower_fence, q3 + {multiplier} * (q3 - q1) AS upper_fence
                FROM (SELECT {QUARTILES} FROM {unpivot_sql(f"kept_{step - 1}", [target])})),
            kept_{step} AS MATERIALIZED (
                SELECT entering.* FROM kept_{step - 1} AS entering, fence_{step}
                WHERE coalesce(isnan({target}) OR {target} BETWEEN lower_fence AND upper_fence, true))"""
        )
    fences = " UNION ALL ".join(
        f"FROM fence_{step}" for step in range(1, len(TARGETS) + 1)
    )
    return (
        f"{', '.join(ctes)}, fences AS ({fences}), kept AS (FROM kept_{len(TARGETS)})"
    )


def box_plots(source: str, keys: str) -> str:
    """Build a subquery that computes summary statistics, whiskers and outlier counts per group."""
    return f"""(
        SELECT box.*,
               least(min(value) FILTER (value >= q1 - 1.5 * (q3 - q1)), min(q1)) AS whisker_low,
               greatest(max(value) FILTER (value <= q3 + 1.5 * (q3 - q1)), max(q3)) AS whisker_high,
               count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS below_count,
               count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS above_count
        FROM (SELECT {keys}, count(value) AS n, {SUMMARY_STATS} FROM {source} GROUP BY ALL) AS box
        JOIN {source} USING ({keys})
        GROUP BY ALL
    )"""


def histogram_sql(source: str, keys: str, bins: int) -> str:
    """Build a subquery that computes an equal-width histogram per group."""
    return f"""(
        WITH ranges AS (
            SELECT {keys}, count(value) AS total, min(value) - if({IS_CONSTANT}, 0.5, 0) AS low,
                   max(value) + if({IS_CONSTANT}, 0.5, 0) AS high
            FROM {source} WHERE value IS NOT NULL GROUP BY ALL),
        edges AS (
            SELECT *, (high - low) / {bins} AS width, low + bin_no * width AS lower_edge,
                   if(bin_no = {bins - 1}, high, low + (bin_no + 1) * width) AS upper_edge
            FROM (SELECT *, unnest(range({bins}))::INTEGER AS bin_no FROM ranges)),
        placed AS (
            SELECT {keys}, id, max(bin_no) AS bin_no
            FROM {source} JOIN edges USING ({keys}) WHERE value >= lower_edge GROUP BY ALL)
        SELECT {keys}, bin_no, lower_edge, upper_edge, count(id) AS n, count(id) / min(total * width) AS density
        FROM edges LEFT JOIN placed USING ({keys}, bin_no)
        GROUP BY ALL
    )"""
