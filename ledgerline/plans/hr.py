"""Staff reports: the reporting hierarchy and pay compared within offices.

Each report is a function ``(spark, data_dir) -> DataFrame`` over the Parquet
tables in ``data_dir``; a ``*_SQL`` constant states the same result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.hierarchy import subtree_totals
from ledgerline.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def employees_with_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with the manager they report to, one level up (a self join)."""
    e = _t(spark, data_dir, "employees")
    m = e.select(F.col("employee_id").alias("manager_id"),
                 F.col("first_name").alias("manager_first_name"),
                 F.col("last_name").alias("manager_last_name"))
    return (e.join(m, F.col("reports_to") == F.col("manager_id"))
            .select("employee_id", "first_name", "manager_id", "manager_first_name",
                    "manager_last_name"))


EMPLOYEES_WITH_MANAGERS_SQL = """
SELECT e.employee_id, e.first_name, m.employee_id AS manager_id, m.first_name AS manager_first_name,
       m.last_name AS manager_last_name
FROM employees e JOIN employees m ON e.reports_to = m.employee_id
"""


def employees_above_office_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid more than their own office's average salary.

    The correlated subquery becomes one aggregate per office joined back; a
    NULL office forms no group, so its employees never qualify.  The
    per-office averages are one row per office, and adaptive execution
    broadcasts them once their measured size is known.
    """
    e = _t(spark, data_dir, "employees")
    averages = (e.filter(F.col("office_id").isNotNull()).groupBy("office_id")
                .agg(F.avg("salary").alias("_office_avg")))
    return (e.join(averages, "office_id")
            .filter(F.col("salary") > F.col("_office_avg"))
            .select("employee_id", "office_id", "salary"))


EMPLOYEES_ABOVE_OFFICE_AVERAGE_SQL = """
SELECT employee_id, office_id, salary FROM employees e
WHERE salary > (SELECT avg(salary) FROM employees i WHERE i.office_id = e.office_id)
"""


def manager_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, payroll and depth of every manager's whole team, direct and indirect reports together."""
    teams = subtree_totals(_t(spark, data_dir, "employees"), "employee_id", "reports_to", "salary")
    return teams.select(F.col("node").alias("employee_id"), F.col("children").alias("direct_reports"),
                        F.col("size").alias("team_size"), F.col("total").alias("team_salary"), "depth")


# For tables without loops in reports_to.
MANAGER_TEAM_ROLLUP_SQL = """
WITH RECURSIVE team AS (
    SELECT m.employee_id AS manager, e.employee_id AS member, e.salary, 1 AS steps
    FROM employees e JOIN employees m ON e.reports_to = m.employee_id
    UNION ALL
    SELECT m.reports_to, t.member, t.salary, t.steps + 1
    FROM team t JOIN employees m ON t.manager = m.employee_id
    WHERE m.reports_to IN (SELECT employee_id FROM employees)
)
SELECT manager AS employee_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS team_size,
       CAST(coalesce(sum(salary), 0) AS BIGINT) AS team_salary, max(steps) AS depth
FROM team GROUP BY manager
"""
