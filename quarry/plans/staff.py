"""Staff roster (``id``, ``name``, ``age``, ``works``) and employee records.

Employee rows repeated under one ``emp_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day
from quarry.operators.ordering import with_position
from quarry.operators.ranking import top_k_per_group
from quarry.session import new_run_dir
from quarry.sinks.files import write_table
from quarry.sources.tables import read_table

# Staff by age ascending, lessons descending, id as text (DuckDB dialect).
STAFF_SORTED_SQL = """
SELECT id, name, age, works, CAST(row_number() OVER (ORDER BY age, works DESC, id) AS INTEGER) AS pos
FROM staff_roster WHERE age IS NOT NULL AND works IS NOT NULL ORDER BY pos
"""

# Dense rank of lessons taught within each age.
STAFF_RANK_IN_AGE_SQL = """
SELECT id, age, works, CAST(dense_rank() OVER (PARTITION BY age ORDER BY works DESC) AS INTEGER) AS rnk
FROM staff_roster WHERE age IS NOT NULL AND works IS NOT NULL
"""

# Name, salary and bonus of every employee row.
EMP_PROJECTION_SQL = "SELECT name, sale, money FROM employees"

# Headcount and pay totals per department.
EMPLOYEES_BY_DEPT_SQL = """
SELECT dept, count(*) AS headcount, coalesce(sum(sale), 0) AS total_sale, coalesce(sum(money), 0) AS total_money
FROM (SELECT DISTINCT * FROM employees) GROUP BY dept
"""

# The two best-paid employees of each job.
EMPLOYEES_TOP_PAID_PER_JOB_SQL = """
SELECT job, CAST(rnk AS INTEGER) AS rnk, emp_id, name, pay FROM (
  SELECT job, emp_id, name, CAST(sale + coalesce(money, 0) AS BIGINT) AS pay,
         row_number() OVER (PARTITION BY job ORDER BY sale + coalesce(money, 0) DESC, emp_id) AS rnk
  FROM (SELECT DISTINCT * FROM employees) WHERE sale IS NOT NULL) WHERE rnk <= 2
"""

# Typed employee records, once per emp_id.
EMPLOYEES_LOAD_SQL = """
SELECT emp_id, name, job,
       CASE WHEN regexp_matches(hire_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(hire_date AS DATE)
            WHEN regexp_matches(hire_date, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$')
            THEN TRY_CAST(strptime(hire_date, '%Y/%m/%d') AS DATE) END AS hire_date,
       sale, money, dept
FROM (SELECT DISTINCT * FROM employees)
"""

# Name of the view the SQL projection runs against.
EMPLOYEES_VIEW = "employees"


def complete_staff(staff: DataFrame) -> DataFrame:
    """Staff rows with both age and lessons taught."""
    return staff.where(F.col("age").isNotNull() & F.col("works").isNotNull())


def sorted_staff(staff: DataFrame) -> DataFrame:
    """Staff with age and lessons, in (age asc, works desc, id asc) order,
    numbered by ``pos``."""
    return with_position(
        complete_staff(staff).select("id", "name", "age", "works"),
        [F.asc("age"), F.desc("works"), F.asc("id")],
    )


def rank_in_age(staff: DataFrame) -> DataFrame:
    """Dense rank of ``works`` (most first) among staff of the same age.

    Ranks are computed over the distinct (age, works) pairs and joined back,
    so an age shared by a large part of the staff never has all of its rows
    ranked inside one task.
    """
    complete = complete_staff(staff).select("id", "age", "works")
    order = Window.partitionBy("age").orderBy(F.desc("works"))
    levels = complete.select("age", "works").distinct().withColumn("rnk", F.dense_rank().over(order))
    return complete.join(levels, ["age", "works"]).select("id", "age", "works", "rnk")


def unique_employees(employees: DataFrame) -> DataFrame:
    """One row per ``emp_id``: rows sharing an ``emp_id`` are whole copies,
    so distinct rows are distinct employees."""
    return employees.distinct()


def staff_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Staff by age, then lessons taught descending, then id, with positions."""
    return sorted_staff(read_table(spark, root, "staff_roster"))


def staff_rank_in_age(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of lessons taught among staff of the same age."""
    return rank_in_age(read_table(spark, root, "staff_roster"))


def emp_projection(spark: SparkSession, root: str) -> DataFrame:
    """Name, salary and bonus of every employee row, answered in SQL over
    a view of the table."""
    read_table(spark, root, "employees").createOrReplaceTempView(EMPLOYEES_VIEW)
    return spark.sql(f"SELECT name, sale, money FROM {EMPLOYEES_VIEW}")


def employees_by_dept(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and salary and bonus totals per department."""
    employees = unique_employees(read_table(spark, root, "employees"))
    return employees.groupBy("dept").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.coalesce(F.sum("sale"), F.lit(0)).cast("bigint").alias("total_sale"),
        F.coalesce(F.sum("money"), F.lit(0)).cast("bigint").alias("total_money"),
    )


def employees_top_paid_per_job(spark: SparkSession, root: str) -> DataFrame:
    """The two best-paid employees of each job, pay being salary plus bonus."""
    employees = unique_employees(read_table(spark, root, "employees")).where(F.col("sale").isNotNull())
    paid = employees.withColumn(
        "pay", F.col("sale").cast("bigint") + F.coalesce(F.col("money"), F.lit(0)).cast("bigint")
    )
    return top_k_per_group(paid, ["job"], [F.desc("pay"), F.asc("emp_id")], 2).select(
        "job", "rnk", "emp_id", "name", "pay"
    )


def typed_employees(employees: DataFrame) -> DataFrame:
    """One row per ``emp_id`` with ``hire_date`` as a date."""
    return unique_employees(employees).select(
        "emp_id", "name", "job", parse_day(F.col("hire_date")).alias("hire_date"), "sale", "money", "dept"
    )


def employees_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed employee records written to a table and returned from it."""
    return load_employees(read_table(spark, root, "employees"), new_run_dir(spark, "employees_load"))


def load_employees(employees: DataFrame, table: str) -> DataFrame:
    """Write one typed record per ``emp_id`` to ``table`` and return them."""
    write_table(typed_employees(employees), table)
    return employees.sparkSession.read.parquet(table)
