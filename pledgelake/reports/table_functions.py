"""The main reports as Spark SQL functions, for analysts who work in SQL.

    SELECT * FROM find_superbackers(DATE '2025-06-01')
    SELECT * FROM find_top_success(10, DATE '2025-06-01', 'Comics')
    SELECT * FROM find_top_popular(NULL, DATE '2025-06-01', 'Comics')
    SELECT * FROM days_to_goal(DATE '2025-06-01')
    SELECT project_days_to_goal(5000000001, DATE '2025-06-01')
    SELECT id, progress.* FROM projects, LATERAL project_progress(id, deadline) AS progress

Spark inlines their bodies into the calling query, so they are optimised like any other SQL. A
SQL function can't pass an argument to LIMIT; the rankings filter on a row number instead, which
Spark turns into the same top-n plan for a small `n`. A larger `n` uses a branch that ranks the
projects within range buckets of the sort key, and a null `n` uses a branch that only sorts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.money import MONEY_TOTAL, ratio_sort_key
from pledgelake.policy import SUPERBACKER_POLICY, SuperbackerPolicy
from pledgelake.schema import TABLES
from pledgelake.sources.pledge_totals import PLEDGE_TOTALS
from pledgelake.sources.tables import Data, Tables, open_tables

# Spark's default windowGroupLimitThreshold: the largest top-n limit it applies in each map task.
_SMALL_RANKING_LIMIT = 1000


def _build_days_to_goal_sql(projects_relation: str) -> str:
    return f"""
SELECT id, name, email, min(met_on) AS reached, datediff(min(met_on), created) AS days
FROM (
    SELECT id, name, email, created,
           if(sum(pledged) OVER (PARTITION BY id ORDER BY backing) >= goal, backing, NULL) AS met_on
    FROM {projects_relation}
    LEFT JOIN (
        SELECT id, backing, sum(amount) AS pledged
        FROM backs WHERE backing <= today GROUP BY id, backing
    ) USING (id)
)
GROUP BY id, name, email, created
"""


_DAYS_TO_GOAL = f"""
days_to_goal(today DATE) RETURNS TABLE (id BIGINT, reached DATE, days INT) RETURN
SELECT id, reached, days FROM ({_build_days_to_goal_sql("projects")})
"""

# Spark decorrelates per-row calls into one join with the distinct arguments, and pushes a constant
# `today` down to the scan. It would pull a plain `id = project` out of that join, leaving a cross
# join of all pledges with every `today`; comparing hashes keeps the project as a join key.
_RUNNING_TOTALS = """(
    SELECT created, goal, backing, sum(pledged) OVER (PARTITION BY id ORDER BY backing) AS so_far
    FROM (SELECT id, backing, sum(amount) AS pledged FROM backs GROUP BY id, backing)
    JOIN projects USING (id)
    WHERE hash(id) = hash(project) AND id >= project AND id <= project AND backing <= today
)"""

_PROJECT_PROGRESS = f"""
project_progress(project BIGINT, today DATE)
RETURNS TABLE (total {MONEY_TOTAL}, reached DATE, days INT) RETURN
SELECT max(so_far), min(if(so_far >= goal, backing, NULL)),
       min(if(so_far >= goal, datediff(backing, created), NULL))
FROM {_RUNNING_TOTALS}
"""

_PROJECT_DAYS_TO_GOAL = f"""
project_days_to_goal(project BIGINT, today DATE) RETURNS INT RETURN
SELECT min(datediff(backing, created)) FROM {_RUNNING_TOTALS} WHERE so_far >= goal
"""


def _build_ranking_sql(
    function_name: str,
    metric: str,
    metric_type: str,
    candidates_sql: str,
    order_by: str,
    bucket_expr: str,
) -> str:
    """Build the definition of a top-n SQL function.

    `bucket_expr` groups rows into a few thousand range buckets that follow `order_by`, best first.
    """
    columns = f"id, name, email, {metric}"
    bucketed_sql = f"(SELECT *, {bucket_expr} AS band FROM ({candidates_sql}))"
    return f"""
{function_name}(n INT, today DATE, project_type STRING)
RETURNS TABLE (id BIGINT, name STRING, email STRING, {metric} {metric_type}) RETURN
SELECT {columns}
FROM (
    SELECT * EXCEPT (position)
    FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS position FROM ({candidates_sql}))
    WHERE n <= {_SMALL_RANKING_LIMIT} AND position <= if(n < 0, raise_error('n must not be negative'), n)
    UNION ALL
    SELECT * EXCEPT (band, before, position)
    FROM (
        SELECT *, before + row_number() OVER (PARTITION BY band ORDER BY {order_by}) AS position
        FROM {bucketed_sql}
        JOIN (
            SELECT band, sum(count(*)) OVER (ORDER BY band) - count(*) AS before
            FROM {bucketed_sql} GROUP BY band
        ) USING (band)
        WHERE before < n
    )
    WHERE n > {_SMALL_RANKING_LIMIT} AND position <= n
    UNION ALL
    SELECT * FROM ({candidates_sql}) WHERE n IS NULL
)
ORDER BY {order_by}
"""


_TOP_SUCCESS = _build_ranking_sql(
    "find_top_success",
    "amount",
    "DECIMAL(28,2)",
    f"""SELECT id, name, email, total AS amount, {ratio_sort_key("total", "goal")} AS ratio, deadline
        FROM projects JOIN {PLEDGE_TOTALS} USING (id)
        WHERE ptype = project_type AND deadline <= today""",
    "ratio DESC, deadline DESC, id",
    "-floor(2000 * log1p(double(ratio.whole) + ratio.high / 1E18))",
)

_PROJECTS_OF_TYPE = (
    "(SELECT * FROM projects WHERE ptype = project_type AND created < today)"
)
_TOP_POPULAR = _build_ranking_sql(
    "find_top_popular",
    "days",
    "INT",
    f"SELECT id, name, email, days FROM ({_build_days_to_goal_sql(_PROJECTS_OF_TYPE)}) WHERE days IS NOT NULL",
    "days, id",
    "days",
)


def _build_superbackers_sql(policy: SuperbackerPolicy) -> str:
    """Build the definition of the `find_superbackers` SQL function.

    The hash in the pledges join lets Spark split a skewed project key; see `lookup`.
    """
    cutoff_expr = f"date_sub(today, {policy.recent_days:d})"
    return f"""
find_superbackers(today DATE) RETURNS TABLE (email STRING, name STRING) RETURN
SELECT email, name
FROM (
    SELECT email, count(*) AS supported, count(DISTINCT ptype) AS types, sum(amount) AS given
    FROM backs
    JOIN (
        SELECT id AS success, ptype
        FROM projects JOIN {PLEDGE_TOTALS} USING (id)
        WHERE total >= goal AND deadline >= {cutoff_expr} AND deadline < today
    ) ON id = success AND hash(id) = hash(success)
    GROUP BY email
)
LEFT JOIN (
    SELECT email, true AS barred FROM backs WHERE request >= {cutoff_expr}
    UNION
    SELECT email, true FROM refunds WHERE decided >= {cutoff_expr}
) USING (email)
JOIN verifies USING (email)
JOIN backers USING (email)
JOIN users USING (email)
WHERE verified <= today
  AND (supported >= {policy.min_projects:d} AND types >= {policy.min_types:d}
       OR given >= {policy.min_total:f} AND barred IS NULL)
ORDER BY email
"""


def register_views_and_functions(
    spark: SparkSession, tables: Tables, policy: SuperbackerPolicy = SUPERBACKER_POLICY
) -> None:
    """Register the tables as temporary views, then the temporary SQL functions that query them."""
    for name in TABLES:
        tables[name].createOrReplaceTempView(name)
    tables.totals.createOrReplaceTempView(PLEDGE_TOTALS)
    progress_functions = (_DAYS_TO_GOAL, _PROJECT_PROGRESS, _PROJECT_DAYS_TO_GOAL)
    for definition in (
        *progress_functions,
        _TOP_SUCCESS,
        _TOP_POPULAR,
        _build_superbackers_sql(policy),
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_sql_functions(
    spark: SparkSession,
    data: Data,
    *,
    today: date = date(2025, 3, 1),
    ptype: str = "Gadgets",
    n: int = 3,
) -> DataFrame:
    """Register the SQL functions and return a project type scorecard that joins three of them.

    The scorecard lists every closed project of the type that has a pledge, with the amount raised,
    the days taken to reach its goal, and whether it is among the `n` fastest.
    """
    register_views_and_functions(spark, open_tables(spark, data))
    return spark.sql(
        """
        SELECT id, raised.name, raised.email, raised.amount, timed.days,
               fastest.days IS NOT NULL AS popular
        FROM find_top_success(NULL, :today, :ptype) AS raised
        LEFT JOIN days_to_goal(:today) AS timed USING (id)
        LEFT JOIN find_top_popular(:n, :today, :ptype) AS fastest USING (id)
        """,
        args={"today": today, "ptype": ptype, "n": n},
    )


def progress_at_updates(spark: SparkSession, data: Data) -> DataFrame:
    """Return funding progress for each project update, as of the end of the day it was posted.

    `total` is the cumulative amount pledged, or null if there were no pledges or the project is
    unknown. `reached` and `days` give when the goal was met, if it had been, which distinguishes
    funding appeals from thank-you messages. Each row calls `project_progress` with its own date.
    """
    register_views_and_functions(spark, open_tables(spark, data))
    return spark.sql("""
        SELECT updates.id, posted, progress.*
        FROM updates, LATERAL project_progress(updates.id, date(posted)) AS progress
        """)
