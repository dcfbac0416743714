"""Reference DuckDB SQL for the experiment queries, over views named after the app's tables.

DuckDB has no tail probability functions, so p-values use Craig's formula, integrated over
[0, pi/2] with the midpoint rule.
"""

from tallywick.queries.reports_sql import ACTION_COUNTS, unpivot_dimensions_sql

_EXPOSED_ACTIONS = """(
    SELECT * FROM feed_actions
    WHERE time::DATE BETWEEN '2026-01-02' AND '2026-01-08' AND exp_group IN (1, 2))"""

_SQUARED_SINES = "[pow(sin((step + 0.5) * pi() / 80000), 2) FOR step IN range(40000)]"

# The five XXH64 prime constants.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def _units_sql(actions: str, keys: str = "") -> str:
    return f"""(
    SELECT {keys} exp_group, user_id, likes, views, likes / nullif(views, 0) AS ctr
    FROM (SELECT {keys} exp_group, user_id, {ACTION_COUNTS}
          FROM {actions} WHERE user_id NOTNULL GROUP BY ALL))"""


def _with_bucket_sql(units: str) -> str:
    """Build SQL that adds ``bucket``, the XXH64 hash of the 8-byte ``user_id`` modulo 50."""
    p1, p2, p3, p4, initial_state = (
        f"{constant}::UHUGEINT" for constant in (_P1, _P2, _P3, _P4, _P5 + 8)
    )
    hash_steps = [
        f"h * {p2}",
        "(h << 31) | (h >> 33)",
        f"xor(h * {p1}, {initial_state})",
        "(h << 27) | (h >> 37)",
        f"h * {p1} + {p4}",
        f"xor(h, h >> 33) * {p2}",
        f"xor(h, h >> 29) * {p3}",
        "xor(h, h >> 32)",
    ]
    query = f"SELECT *, ((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT AS h FROM {units}"
    for step in hash_steps:
        query = f"SELECT * REPLACE (({step}) % {2**64}::UHUGEINT AS h) FROM ({query})"
    return f"(SELECT *, (h % 50)::INT AS bucket FROM ({query}))"


def _test_statistics_sql(units: str, metric: str, keys: str = "everyone") -> str:
    """Build SQL for Welch and Mann-Whitney tests by ``keys``, directly from variances and ranks."""
    moments = ", ".join(
        f"{agg_func}({metric}) FILTER (exp_group = {group}) AS {name}_{role}"
        for role, group in (("control", 1), ("treatment", 2))
        for name, agg_func in (("n", "count"), ("mean", "avg"), ("var", "var_samp"))
    )
    return f"""(
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY {keys}, {metric}) AS tied,
               rank() OVER (PARTITION BY {keys} ORDER BY {metric}) + (tied - 1) / 2 AS midrank
        FROM (SELECT *, true AS everyone FROM {units})),
    described AS (
        SELECT {"" if keys == "everyone" else keys + ","} {moments},
               sum(midrank) FILTER (exp_group = 1 AND {metric} NOTNULL) AS rank_sum,
               sum(tied * tied - 1) FILTER ({metric} NOTNULL) AS ties
        FROM ranked GROUP BY ALL),
    tested AS (
        SELECT *, var_control / n_control AS a, var_treatment / n_treatment AS b,
               (mean_control - mean_treatment) / sqrt(nullif(a + b, 0)) AS t,
               pow(nullif(a + b, 0), 2)
               / (a * a / (n_control - 1) + b * b / (n_treatment - 1)) AS dof,
               nullif(n_control * n_treatment, 0) AS pairs, n_control + n_treatment AS n,
               CASE WHEN pairs > 0 THEN rank_sum - n_control * (n_control + 1) / 2 END AS u,
               (abs(u - pairs / 2) - 0.5)
               / sqrt(nullif(pairs / 12 * (n + 1 - ties / (n * (n - 1))), 0)) AS z
        FROM described)
    SELECT *, list_avg([pow(1 + t * t / dof / s, -dof / 2) FOR s IN {_SQUARED_SINES}]) AS p_welch,
           CASE WHEN z <= 0 THEN 1
                ELSE list_avg([exp(-z * z / 2 / s) FOR s IN {_SQUARED_SINES}]) END AS p_rank
    FROM tested)"""


def _welch_test_sql(units: str, metric: str) -> str:
    return f"""
SELECT n_control, n_treatment, mean_control, mean_treatment, t, dof, p_welch AS p_value
FROM {_test_statistics_sql(units, metric)}"""


def _welch_and_rank_tests_sql(
    actions: str, keys: str, all_groups: str | None = None
) -> str:
    return f"""
SELECT {keys}, coalesce(n_control, 0) AS n_control, coalesce(n_treatment, 0) AS n_treatment,
       mean_control, mean_treatment, t, p_welch, u, p_rank
FROM {_test_statistics_sql(_units_sql(actions, keys + ","), "ctr", keys)}
{f"RIGHT JOIN {all_groups} USING ({keys})" if all_groups else ""}"""


def _histogram_sql(values: str, bin_spec: str, count_column: str) -> str:
    """Build SQL for a per-arm histogram of ``values``, which has columns ``exp_group`` and ``x``.

    ``bin_spec`` selects each arm's lower bound ``lo``, range ``r`` and number of bins ``k``.
    """
    return f"""
WITH points AS (SELECT * FROM {values} WHERE x NOTNULL),
bins AS (SELECT *, unnest(range(CASE WHEN r = 0 THEN 1 ELSE k::INT END))::INT AS bin
         FROM ({bin_spec}))
SELECT exp_group, bin, lo + bin * r / k AS bin_low, lo + (bin + 1) * r / k AS bin_high,
       count(*) FILTER (r = 0 OR bin = least(floor(k * (x - lo) / r), k - 1)) AS {count_column}
FROM bins JOIN points USING (exp_group) GROUP BY ALL"""


_UNITS = _units_sql(_EXPOSED_ACTIONS)

USER_CTR = f"SELECT * FROM {_UNITS}"

ARM_SUMMARY = f"""
SELECT exp_group, count(*) AS users, count(ctr) AS users_with_ctr,
       count(*) FILTER (arms = 2) AS users_in_both_arms, sum(likes)::BIGINT AS likes,
       sum(views)::BIGINT AS views, sum(likes) / nullif(sum(views), 0) AS global_ctr,
       avg(ctr) AS mean_ctr
FROM {_UNITS} JOIN (SELECT user_id, count(*) AS arms FROM {_UNITS} GROUP BY ALL) USING (user_id)
GROUP BY exp_group"""

CTR_QUANTILES = f"""
SELECT exp_group, pct, len(ctrs) AS n, ctrs[pct * len(ctrs) // 100 + 1] AS ctr_quantile
FROM (SELECT exp_group, list_sort(list(ctr)) AS ctrs, unnest([10, 25, 50, 75, 90, 99]) AS pct
      FROM {_UNITS} WHERE ctr NOTNULL GROUP BY exp_group)"""

CTR_MIDRANKS = f"""
SELECT exp_group, user_id, ctr, avg(place) OVER (PARTITION BY ctr) AS midrank,
       count(*) OVER (PARTITION BY ctr) AS tie_size
FROM (SELECT *, row_number() OVER (ORDER BY ctr) AS place FROM {_UNITS} WHERE ctr NOTNULL)"""

SMOOTHED_CTR = f"""
SELECT *, (likes + 5 * global_ctr) / (views + 5) AS smoothed_ctr
FROM (SELECT * EXCLUDE (ctr), sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS global_ctr
      FROM {_UNITS} WINDOW arm AS (PARTITION BY exp_group))"""

BUCKET_METRICS = f"""
SELECT exp_group, bucket, count(*) AS users, sum(likes) / nullif(sum(views), 0) AS bucket_ctr,
       list(ctr ORDER BY ctr NULLS LAST)[9 * count(ctr) // 10 + 1] AS ctr9
FROM {_with_bucket_sql(_UNITS)} GROUP BY exp_group, bucket"""

CTR_HISTOGRAM = _histogram_sql(
    f"(SELECT exp_group, ctr AS x FROM {_UNITS})",
    """SELECT unnest(arms) AS exp_group, lo, r,
              ceil(greatest(log2(n) + 1,
                            least(r * pow(n, 1 / 3) / nullif(2 * q, 0), 2 * sqrt(n)))) AS k
       FROM (SELECT list(DISTINCT exp_group) AS arms, count(*) AS n, min(x) AS lo, max(x) - lo AS r,
                    quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS q
             FROM points)""",
    "users",
)

BUCKET_CTR_HISTOGRAM = _histogram_sql(
    f"(SELECT exp_group, bucket_ctr AS x FROM ({BUCKET_METRICS}))",
    "SELECT exp_group, min(x) AS lo, max(x) - lo AS r, 20 AS k FROM points GROUP BY exp_group",
    "n_buckets",
)

TWO_PEAK_MIXTURE = f"""
WITH RECURSIVE viewers AS MATERIALIZED (
    SELECT exp_group, user_id, views AS n, least(likes, views) AS k FROM {_UNITS} WHERE views > 0),
mixture AS (
    SELECT 0 AS iteration, exp_group, unnest(['low', 'high']) AS component, count(*) AS users,
           0.5::DOUBLE AS share, unnest([0.1, 0.4])::DOUBLE AS rate
    FROM viewers GROUP BY exp_group
    UNION ALL
    SELECT iteration + 1, exp_group, component, users, avg(weight),
           coalesce(sum(weight * k) / nullif(sum(weight * n), 0), rate)
    FROM (SELECT *, odds / sum(odds) OVER (PARTITION BY exp_group, user_id) AS weight
          FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY exp_group, user_id)) AS odds
                FROM (SELECT *, coalesce(
                          ln(nullif(share, 0)) + if(k > 0, k * ln(nullif(rate, 0)), 0)
                          + if(n > k, (n - k) * ln(nullif(1 - rate, 0)), 0),
                          '-inf'::DOUBLE) AS score
                      FROM mixture JOIN viewers USING (exp_group) WHERE iteration < 50)))
    GROUP BY iteration, exp_group, component, users, rate)
SELECT * EXCLUDE (iteration) FROM mixture WHERE iteration = 50"""

CTR_WELCH_TEST = _welch_test_sql(_UNITS, "ctr")

SMOOTHED_CTR_WELCH_TEST = _welch_test_sql(f"({SMOOTHED_CTR})", "smoothed_ctr")

CTR_RANK_TEST = f"""
SELECT n_control, n_treatment, u, z, p_rank AS p_value FROM {_test_statistics_sql(_UNITS, "ctr")}"""

BUCKET_TESTS = f"""
WITH buckets AS ({BUCKET_METRICS})
SELECT unnest(['bucket_welch', 'bucket_mann_whitney']) AS method, n_control, n_treatment,
       unnest([t, u]) AS statistic, unnest([p_welch, p_rank]) AS p_value
FROM {_test_statistics_sql("buckets", "bucket_ctr")}
UNION ALL
SELECT 'ctr9_mann_whitney', n_control, n_treatment, u, p_rank FROM {_test_statistics_sql("buckets", "ctr9")}"""

_REGISTERED_EXPERIMENT_ACTIONS = """(
    SELECT experiment_id, arm AS exp_group, user_id, action
    FROM (SELECT *, unnest([1, 2]) AS arm, unnest([control_group, treatment_group]) AS exp_group
          FROM experiments)
    JOIN feed_actions USING (exp_group)
    WHERE time::DATE BETWEEN start_day AND coalesce(end_day, 'infinity'))"""

TESTS_PER_EXPERIMENT = _welch_and_rank_tests_sql(
    _REGISTERED_EXPERIMENT_ACTIONS, "experiment_id", all_groups="experiments"
)

SAMPLE_RATIOS = f"""
SELECT *, list_avg([exp(-z * z / 2 / s) FOR s IN {_SQUARED_SINES}]) AS p_value
FROM (SELECT experiment_id, count(DISTINCT user_id) FILTER (exp_group = 1) AS users_control,
             count(DISTINCT user_id) FILTER (exp_group = 2) AS users_treatment,
             (users_control - users_treatment)
             / sqrt(nullif(users_control + users_treatment, 0)) AS z
      FROM experiments LEFT JOIN {_REGISTERED_EXPERIMENT_ACTIONS} USING (experiment_id) GROUP BY experiment_id)"""

TESTS_PER_SEGMENT = _welch_and_rank_tests_sql(
    unpivot_dimensions_sql(_EXPOSED_ACTIONS), "dimension, dimension_value"
)

TESTS_PER_TENURE = _welch_and_rank_tests_sql(
    f"""(SELECT *, CASE WHEN user_id IN (SELECT user_id FROM feed_actions WHERE time < '2026-01-02')
                        THEN 'old' ELSE 'new' END AS tenure
         FROM {_EXPOSED_ACTIONS})""",
    "tenure",
)

_EXPERIMENT_DAYS = "(SELECT DATE '2026-01-02' + unnest(range(7))::INT AS through_day)"

CUMULATIVE_DAILY_TESTS = _welch_and_rank_tests_sql(
    f"(SELECT * FROM {_EXPOSED_ACTIONS} JOIN {_EXPERIMENT_DAYS} ON time::DATE <= through_day)",
    "through_day",
    all_groups=_EXPERIMENT_DAYS,
)
