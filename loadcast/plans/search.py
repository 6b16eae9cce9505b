"""Multi-condition searches over the staff table.

Values are used as delivered: names keep their padding, job prefixes are
case-sensitive on the raw text, and a NULL in any tested column fails the
condition (SQL three-valued logic drops it in ``filter``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.positions import number_rows
from loadcast.sources import tables

# Person ids numbered together in one task.
PERSON_ID_RANGE = 65536

PEOPLE_COLUMNS = ("person_id", "name", "age", "salary", "job")

# The four searches: (case id, salary comparison, bound, job prefix). Every
# search also requires age < 40.
SEARCHES = (
    (1, ">=", 100000, "D"),
    (2, "<=", 100000, "C"),
    (3, ">=", 100000, "P"),
    (4, "<=", 100000, "A"),
)


def condition(salary_op: str, bound: int, prefix: str, max_age: int = 40) -> Column:
    salary = F.col("salary")
    s = salary >= bound if salary_op == ">=" else salary <= bound
    return (F.col("age") < max_age) & s & F.col("job").startswith(prefix)


def with_mask(df: DataFrame, expression: str, name: str = "matches") -> DataFrame:
    """Evaluate a Spark SQL boolean expression string into a mask column."""
    return df.withColumn(name, F.expr(expression))


def filter_expression(df: DataFrame, expression: str) -> DataFrame:
    """Rows for which a Spark SQL boolean expression string holds (a NULL
    result, from a NULL in a tested column, does not)."""
    return with_mask(df, expression, "_mask").filter(F.col("_mask")).drop("_mask")


def people_condition_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row matching each of the four searches, tagged with its case id."""
    p = tables.people(spark, data_dir).select(*PEOPLE_COLUMNS)
    cases = [F.when(condition(op, bound, prefix), F.lit(case)) for case, op, bound, prefix in SEARCHES]
    return p.select(F.explode(F.array_compact(F.array(*cases))).alias("case_id"), *PEOPLE_COLUMNS)


PEOPLE_CONDITION_SEARCH_SQL = " UNION ALL ".join(
    f"SELECT CAST({case} AS INT) AS case_id, person_id, name, age, salary, job FROM people "
    f"WHERE age < 40 AND salary {op} {bound} AND starts_with(job, '{prefix}')"
    for case, op, bound, prefix in SEARCHES
)


def people_filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and job of staff under 40 earning at least 100000 with a job starting 'D'."""
    p = tables.people(spark, data_dir)
    return p.filter(condition(">=", 100000, "D")).select("name", "job")


PEOPLE_FILTER_PROJECT_SQL = (
    "SELECT name, job FROM people WHERE age < 40 AND salary >= 100000 AND starts_with(job, 'D')"
)

# The condition of the expression search, as SQL text.
SEARCH_EXPRESSION = "age < 40 AND salary <= 100000 AND job LIKE 'C%'"


def people_filter_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of staff rows for which the search expression holds."""
    return filter_expression(tables.people(spark, data_dir).select(*PEOPLE_COLUMNS), SEARCH_EXPRESSION)


PEOPLE_FILTER_EXPRESSION_SQL = f"SELECT person_id, name, age, salary, job FROM people WHERE {SEARCH_EXPRESSION}"


def people_match_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based positions (in person order, assigned before filtering) of
    rows matching the 'D' search, with the rows.

    Rows are numbered in ranges of person ids plus per-range offsets, so no
    single task orders the whole table; the order covers all columns, so
    repeats get consecutive positions.
    """
    p = tables.people(spark, data_dir).select(*PEOPLE_COLUMNS)
    order = [F.col(c).asc_nulls_first() for c in PEOPLE_COLUMNS]
    bucket = F.floor(F.col("person_id") / F.lit(PERSON_ID_RANGE))
    pos = number_rows(p, [], order, bucket)
    return pos.filter(condition(">=", 100000, "D")).select("position", *PEOPLE_COLUMNS)


PEOPLE_MATCH_POSITIONS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY person_id, name NULLS FIRST, age NULLS FIRST, salary NULLS FIRST, job NULLS FIRST) - 1 AS position,
         person_id, name, age, salary, job FROM people) t
WHERE age < 40 AND salary >= 100000 AND starts_with(job, 'D')
"""
