"""Load of the workforce source tables under their declared rules.

Each table is written in one pass: rows are marked with the rules they break, split
into sound and violating ones as they are written, and counted on the way.  A table
without violations becomes the stored one; otherwise the earlier stored table stays, and
the violating rows are kept beside it with the rules they break.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.operators.constraints import TableSpec, declared_rules, with_broken_rules
from starloom.session import source_job_dir
from starloom.sources.models import latest_load, new_part, publish
from starloom.sources.staging import read_hr_staging

SOURCE_TABLES = [
    TableSpec("stg_employees", key=["employee_id"],
              not_null=["employee_id", "first_name", "last_name", "hire_date", "department", "title", "salary", "site"],
              unique=[["employee_id"], ["email"]],
              max_lengths={"first_name": 100, "last_name": 100, "email": 150, "department": 80, "title": 80, "site": 80}),
    TableSpec("stg_department_changes", key=["change_id"],
              not_null=["change_id", "employee_id", "new_department", "change_date"], unique=[["change_id"]],
              max_lengths={"old_department": 80, "new_department": 80, "reason": 200}),
    TableSpec("stg_salary_history", key=["history_id"],
              not_null=["history_id", "employee_id", "new_salary", "change_date"], unique=[["history_id"]],
              max_lengths={"adjustment_type": 50}),
]


def write_checked(rows: DataFrame, spec: TableSpec, path: str) -> dict[str, int]:
    """Write ``rows`` below ``path``, sound and violating ones apart; returns how many break each rule."""
    seen = Observation()
    counts = [F.count_if(F.array_contains("broken_rules", f"{column}:{rule}")).alias(f"{column}:{rule}")
              for column, rule in declared_rules(spec)] + [F.count(F.lit(1)).alias("rows")]
    marked = with_broken_rules(rows, spec).observe(seen, *counts)
    marked.withColumn("sound", F.size("broken_rules") == 0).write.partitionBy("sound").parquet(path)
    found = seen.get
    if not found.pop("rows"):
        rows.write.parquet(posixpath.join(path, "sound=true"))      # no rows make no folder by themselves
    return found


def load_checked(spark: SparkSession, tables: dict[str, DataFrame], specs: list[TableSpec], root: str) -> DataFrame:
    """Load ``tables`` under ``root``: table_name, column_name, rule, violations and stored.

    All tables of the load are published together.  Those that break a rule are published
    as they were before, with their violating rows as table ``<name>_violations``.
    """
    before, load, found = latest_load(spark, root), new_part(), []
    parts = dict(before.parts) if before else {}
    for spec in specs:
        path = posixpath.join(load, spec.name)
        broken = write_checked(tables[spec.name], spec, posixpath.join(root, path))
        stored = not any(broken.values())
        parts.pop(f"{spec.name}_violations", None)
        if stored:
            parts[spec.name] = [posixpath.join(path, "sound=true")]
        else:
            parts[f"{spec.name}_violations"] = [posixpath.join(path, "sound=false")]
        found += [(spec.name, column, rule, broken[f"{column}:{rule}"], stored) for column, rule in declared_rules(spec)]
    publish(spark, root, parts)
    return spark.createDataFrame(found, "table_name string, column_name string, rule string, violations long, stored boolean")


def hr_source_load_checked(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Load the three workforce source tables; one row per rule with the rows that break it."""
    root = source_job_dir(spark, "hr_source_load", staging_dir)
    return load_checked(spark, read_hr_staging(spark, staging_dir), SOURCE_TABLES, root)


# Reference SQL (DuckDB), one query per rule.
_COUNTS = {
    "required": "SELECT count(*) FROM {table} WHERE {column} IS NULL",
    "length": "SELECT count(*) FROM {table} WHERE length(rtrim({column}, ' ')) > {limit}",
    "unique": "SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL "
              "GROUP BY lower(strip_accents(rtrim(CAST({column} AS VARCHAR), ' '))) HAVING count(*) > 1)",
}
HR_SOURCE_LOAD_CHECKED_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, CAST(("
    + _COUNTS[rule].format(table=spec.name, column=column, limit=spec.max_lengths.get(column)) + ") AS BIGINT) AS violations"
    for spec in SOURCE_TABLES for column, rule in declared_rules(spec)
) + ") SELECT *, sum(violations) OVER (PARTITION BY table_name) = 0 AS stored FROM v"
