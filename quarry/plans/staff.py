"""Staff records (employees, salary history, title history): profiles, rankings, status reports and
write-backs to a database.

The tables normally live in a database and are read over JDBC (``quarry.sources.jdbc``); the jobs
take any ``TableStore`` for what they publish and accept the input tables as DataFrames, so the
same code runs against Parquet copies of those tables. A period whose ``to_date`` is 9999-01-01 is
still open: the current salary, the current title.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.summaries import top_k
from quarry.session import fresh_dir
from quarry.sources import files
from quarry.sources.catalog import table_profile
from quarry.sources.jdbc import JdbcConnection, scan_jdbc_query, scan_jdbc_table
from quarry.sources.table_store import CatalogStore, TableStore
from quarry.sources.tables import load

# The date that marks a salary or title period as still open.
OPEN_END = dt.date(9999, 1, 1)

# Names of the tables the leaver publication writes, in the order it writes them.
LEAVER_TABLES = ("senior_engineers_left_table", "left_table", "left_tempview", "left_df")
LEAVER_VIEW = "senior_engineers_left_tempview"
TOP_SALARIES_TABLE = "aces"


def salary_order() -> list[Column]:
    """Ranking of salary rows: highest salary first, ties by employee and period."""
    return [F.col("salary").desc(), F.col("emp_no").asc(), F.col("from_date").asc(), F.col("to_date").asc()]


def _is_open(c: str = "to_date") -> Column:
    return F.col(c) == F.lit(OPEN_END)


# ---------------------------------------------------------------- transforms


def top_salaries(salaries: DataFrame, k: int | None = 10000) -> DataFrame:
    """The ``k`` highest salary rows (an employee may repeat), ties by emp_no, from_date, to_date."""
    return top_k(salaries.select("emp_no", "salary", "from_date", "to_date"), salary_order(), k)


def title_status(titles: DataFrame, title: str = "Senior Engineer") -> DataFrame:
    """Rows of one title with ``employment_status``: ``current`` while the title is open, else ``left``.

    A NULL ``to_date`` counts as ``left``: it ends the title, not necessarily the employment.
    """
    return titles.where(F.col("title") == title).select(
        "emp_no",
        "title",
        "from_date",
        "to_date",
        F.when(_is_open(), "current").otherwise("left").alias("employment_status"),
    )


def status_counts(status: DataFrame) -> DataFrame:
    """Rows per employment_status."""
    return status.groupBy("employment_status").agg(F.count(F.lit(1)).alias("count"))


def current_salary_by_title(titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per current title: holders with a current salary, and the mean over (title, salary) pairs.

    Each employee's open titles are paired with each of their open salaries. The pairs are never
    built: titles are counted per (employee, title) and salaries summed per employee, one row per
    employee on each side, so the join cannot multiply a heavy employee's rows.
    """
    cur_titles = titles.where(_is_open()).groupBy("emp_no", "title").agg(F.count(F.lit(1)).alias("n_t"))
    cur_pay = salaries.where(_is_open()).groupBy("emp_no").agg(
        F.sum("salary").alias("pay_sum"), F.count(F.lit(1)).alias("n_s")
    )
    pairs = cur_titles.join(cur_pay, "emp_no")
    return pairs.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_employees"),
        (
            F.sum(F.col("n_t") * F.col("pay_sum")).cast("double") / F.sum(F.col("n_t") * F.col("n_s")).cast("double")
        ).alias("avg_salary"),
    )


def pay_title_history(salaries: DataFrame, titles: DataFrame) -> DataFrame:
    """What each employee earned under which title, and when: every salary with every title in force on a common day.

    Periods run up to, not including, their end. A title without an end is in force from its start on.
    """
    pay, held = salaries.alias("pay"), titles.alias("held")
    return pay.join(held, "emp_no").select(
        "emp_no",
        "title",
        "salary",
        F.greatest("pay.from_date", "held.from_date").alias("valid_from"),
        F.least("pay.to_date", "held.to_date").alias("valid_to"),  # skips a missing end
    ).where("valid_from < valid_to")


def title_survival(titles: DataFrame, as_of: dt.date = dt.date(2002, 8, 1)) -> DataFrame:
    """Per title and number of days: the share of its holders who still held it after so long (Kaplan-Meier).

    A spell ends when the employee's next title starts. Spells without one are open and count as held for as long as
    they were watched: until their end or ``as_of``. Only days on which a spell ended are listed.
    """
    begun = titles.where(F.col("from_date") < F.lit(as_of)).withColumn("_day", F.unix_date("from_date"))
    later = Window.partitionBy("emp_no").orderBy("_day").rangeBetween(1, Window.unboundedFollowing)
    spells = begun.withColumn("next", F.min("from_date").over(later))
    until = F.coalesce("next", F.least("to_date", F.lit(as_of)))
    spells = spells.select("title", F.date_diff(until, "from_date").alias("days"), F.col("next").isNotNull().alias("moved")).where("days > 0")
    by_days = spells.groupBy("title", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("moved").alias("n_moved"))
    by_title = Window.partitionBy("title").orderBy("days")
    at_risk = F.sum("n").over(by_title.rowsBetween(0, Window.unboundedFollowing))
    watched = by_days.withColumn("n_at_risk", at_risk).where("n_moved > 0")
    still = F.product(1 - F.col("n_moved") / F.col("n_at_risk")).over(by_title.rowsBetween(Window.unboundedPreceding, 0))
    return watched.select("title", "days", "n_at_risk", "n_moved", still.alias("share_still_held"))


def pay_gap(employees: DataFrame, titles: DataFrame, salaries: DataFrame, as_of: dt.date = dt.date(2002, 8, 1)) -> DataFrame:
    """Per current title, how much less women earn than men, as a share of men's mean pay.

    ``adjusted_gap`` compares only women and men with the same full years of service, and weighs these groups by their
    women. A gap is NULL where there is nobody to compare.
    """
    before = F.date_format("hire_date", "MMdd") > as_of.strftime("%m%d")
    years = as_of.year - F.year("hire_date") - before.cast("int")
    people = employees.select("emp_no", "gender", years.alias("years"))
    held = titles.where(_is_open()).select("emp_no", "title").join(salaries.where(_is_open()).select("emp_no", "salary"), "emp_no")

    def of(gender: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("gender") == gender, value)), F.lit(0))

    def gap(women: str, men: str, women_pay: str, men_pay: str) -> Column:
        return 1 - F.try_divide(F.try_divide(women_pay, women), F.try_divide(men_pay, men))

    alike = held.join(people, "emp_no").groupBy("title", "years").agg(
        of("F", F.lit(1)).alias("women"), of("M", F.lit(1)).alias("men"), of("F", F.col("salary")).alias("women_pay"), of("M", F.col("salary")).alias("men_pay")
    )
    alike = alike.withColumn("gap", gap("women", "men", "women_pay", "men_pay"))
    sums = [F.sum(c).alias(c) for c in ("women", "men", "women_pay", "men_pay")]
    compared = F.sum(F.when(F.col("gap").isNotNull(), F.col("women")))
    total = alike.groupBy("title").agg(*sums, F.try_divide(F.sum(F.col("gap") * F.col("women")), compared).alias("adjusted_gap"))
    return total.select("title", F.col("women").alias("n_women"), F.col("men").alias("n_men"), gap("women", "men", "women_pay", "men_pay").alias("raw_gap"), "adjusted_gap")


def salary_by_year(salaries: DataFrame) -> DataFrame:
    """Per calendar year of from_date: salary rows started, their mean and maximum."""
    return salaries.groupBy(F.year("from_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("salary").alias("avg_salary"), F.max("salary").alias("max_salary")
    )


def headcount_by_hire_year(employees: DataFrame) -> DataFrame:
    """Employees per (hire year, gender)."""
    return employees.groupBy(F.year("hire_date").alias("hire_year"), "gender").agg(
        F.count(F.lit(1)).alias("n_employees")
    )


def leaver_last_salary(salaries: DataFrame) -> DataFrame:
    """Employees with no open salary row: their last end date and the salary of their latest start."""
    per_emp = salaries.groupBy("emp_no").agg(
        F.max(_is_open().cast("int")).alias("has_open"),
        F.max("to_date").alias("left_date"),
        F.max_by("salary", "from_date").alias("last_salary"),
    )
    return per_emp.where(F.col("has_open") == 0).select("emp_no", "left_date", "last_salary")


# ---------------------------------------------------------------- publishing


def publish_top_salaries(
    salaries: DataFrame, store: TableStore, csv_path: str, k: int | None = 10000
) -> DataFrame:
    """Write the top salary rows to table ``aces`` (replaced) and to a Snappy CSV without header;
    return the table read back."""
    store.write(top_salaries(salaries, k), TOP_SALARIES_TABLE, mode="overwrite")
    published = store.read(TOP_SALARIES_TABLE)
    files.sink_csv_snappy(published, csv_path)
    # A table keeps no row order; the (at most k) rows read back are put in ranking order again.
    return top_k(published, salary_order(), None)


def publish_leavers(status: DataFrame, store: TableStore) -> DataFrame:
    """Publish the ``left`` status rows: a session view and four replaced tables, then a create-only
    write that must fail because its table exists. Returns table ``left_df`` read back.

    The first table is written from the status rows; the others are copied from it, so the source
    is scanned once.
    """
    spark = status.sparkSession
    left = status.where(F.col("employment_status") == "left")
    left.createOrReplaceTempView(LEAVER_VIEW)
    store.write(spark.table(LEAVER_VIEW), LEAVER_TABLES[0], mode="overwrite")
    first = store.read(LEAVER_TABLES[0])
    for name in LEAVER_TABLES[1:]:
        store.write(first, name, mode="overwrite")
    try:
        store.write(first, LEAVER_TABLES[-1], mode="errorifexists")
    except AnalysisException as error:
        if "already exists" not in str(error):
            raise
    else:
        raise RuntimeError(f"create-only write to existing table {LEAVER_TABLES[-1]} did not fail")
    return store.read(LEAVER_TABLES[-1])


def describe_tables(store: TableStore, names: tuple[str, ...]) -> DataFrame:
    """Per written table and column: ``table_name, column, type, n_rows``."""
    parts = [
        table_profile(store.read(name)).select(F.lit(name).alias("table_name"), "column", "type", "n_rows")
        for name in names
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------- reading the tables


def staff_table(
    spark: SparkSession, root: str, name: str, conn: JdbcConnection | None = None, num_partitions: int = 8
) -> DataFrame:
    """A staff table: over JDBC when ``conn`` is given (split into ``num_partitions`` parallel range
    reads on ``emp_no``), else the Parquet copy ``<root>/<name>.parquet``."""
    if conn is not None:
        return scan_jdbc_table(spark, conn, name, partition_column="emp_no", num_partitions=num_partitions)
    return load(spark, root, name)


def title_rows_query(title: str, backslash_escapes: bool = False) -> str:
    """SQL that selects one title's rows inside the database (the title as a quoted literal).

    ``backslash_escapes`` is for databases such as MySQL that read a backslash in a literal as an escape.
    """
    quoted = title.replace("\\", "\\\\") if backslash_escapes else title
    quoted = quoted.replace("'", "''")
    return f"SELECT emp_no, title, from_date, to_date FROM titles WHERE title = '{quoted}'"


def titles_of(spark: SparkSession, root: str, title: str, conn: JdbcConnection | None = None) -> DataFrame:
    """The titles rows of one title; with ``conn`` the database evaluates the title filter, otherwise
    the filter is pushed into the Parquet scan."""
    if conn is not None:
        return scan_jdbc_query(spark, conn, title_rows_query(title, conn.url.startswith(("jdbc:mysql", "jdbc:mariadb"))))
    return load(spark, root, "titles").where(F.col("title") == title)


# ---------------------------------------------------------------- jobs


def staff_table_profile(spark: SparkSession, root: str, conn: JdbcConnection | None = None) -> DataFrame:
    """Columns, types and row count of the employee table."""
    return table_profile(staff_table(spark, root, "employees", conn))


def staff_top_salaries(
    spark: SparkSession,
    root: str,
    k: int = 10000,
    store: TableStore | None = None,
    conn: JdbcConnection | None = None,
) -> DataFrame:
    """The top salary rows, published to table ``aces`` and a Snappy CSV; the table read back."""
    base = fresh_dir(spark, "staff-top-salaries")
    store = store or CatalogStore(spark, location=f"{base}/tables")
    return publish_top_salaries(staff_table(spark, root, "salaries", conn), store, f"{base}/csv", k)


def staff_title_status(
    spark: SparkSession, root: str, title: str = "Senior Engineer", conn: JdbcConnection | None = None
) -> DataFrame:
    """Rows of one title with ``employment_status``: ``current`` while the title is open, else ``left``."""
    return title_status(titles_of(spark, root, title, conn), title)


def staff_status_counts(
    spark: SparkSession, root: str, title: str = "Senior Engineer", conn: JdbcConnection | None = None
) -> DataFrame:
    """Rows per employment_status."""
    return status_counts(title_status(titles_of(spark, root, title, conn), title))


def staff_publish_leavers(
    spark: SparkSession,
    root: str,
    title: str = "Senior Engineer",
    store: TableStore | None = None,
    conn: JdbcConnection | None = None,
) -> DataFrame:
    """Publish the ``left`` status rows: a session view and four replaced tables, then a create-only
    write that must fail because its table exists. Returns table ``left_df`` read back.
    """
    store = store or CatalogStore(spark, location=fresh_dir(spark, "staff-leavers"))
    return publish_leavers(title_status(titles_of(spark, root, title, conn), title), store)


def staff_writeback_describe(
    spark: SparkSession, root: str, store: TableStore | None = None, conn: JdbcConnection | None = None
) -> DataFrame:
    """Run both publications into one store, then describe every table they wrote."""
    base = fresh_dir(spark, "staff-writeback")
    store = store or CatalogStore(spark, location=f"{base}/tables")
    publish_top_salaries(staff_table(spark, root, "salaries", conn), store, f"{base}/csv")
    title = "Senior Engineer"
    publish_leavers(title_status(titles_of(spark, root, title, conn), title), store)
    return describe_tables(store, (TOP_SALARIES_TABLE, *LEAVER_TABLES))


def staff_current_salary_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Per current title: holders with a current salary, and the mean over (title, salary) pairs."""
    return current_salary_by_title(load(spark, root, "titles"), load(spark, root, "salaries"))


def staff_pay_title_history(spark: SparkSession, root: str) -> DataFrame:
    """One timeline of every employee's salaries and titles."""
    return pay_title_history(load(spark, root, "salaries"), load(spark, root, "titles"))


def staff_title_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long employees hold each title before the next one, counting those who still wait."""
    return title_survival(load(spark, root, "titles"))


def staff_pay_gap(spark: SparkSession, root: str) -> DataFrame:
    """The pay of women and men per current title, before and after allowing for years of service."""
    return pay_gap(load(spark, root, "employees"), load(spark, root, "titles"), load(spark, root, "salaries"))


def staff_salary_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar year of from_date: salary rows started, their mean and maximum."""
    return salary_by_year(load(spark, root, "salaries"))


def staff_headcount_by_hire_year(spark: SparkSession, root: str) -> DataFrame:
    """Employees per (hire year, gender)."""
    return headcount_by_hire_year(load(spark, root, "employees"))


def staff_leaver_last_salary(spark: SparkSession, root: str) -> DataFrame:
    """Employees with no open salary row: their last end date and the salary of their latest start."""
    return leaver_last_salary(load(spark, root, "salaries"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

STAFF_TOP_SALARIES_SQL = """
SELECT emp_no, salary, from_date, to_date FROM salaries
ORDER BY salary DESC, emp_no, from_date, to_date LIMIT 10000
"""

STAFF_TITLE_STATUS_SQL = """
SELECT emp_no, title, from_date, to_date,
       CASE WHEN to_date = DATE '9999-01-01' THEN 'current' ELSE 'left' END AS employment_status
FROM titles WHERE title = 'Senior Engineer'
"""

STAFF_STATUS_COUNTS_SQL = f"""
SELECT employment_status, count(*) AS count FROM ({STAFF_TITLE_STATUS_SQL}) s GROUP BY employment_status
"""

STAFF_PUBLISH_LEAVERS_SQL = f"SELECT * FROM ({STAFF_TITLE_STATUS_SQL}) s WHERE employment_status = 'left'"

STAFF_CURRENT_SALARY_BY_TITLE_SQL = """
SELECT t.title, count(DISTINCT t.emp_no) AS n_employees, avg(s.salary) AS avg_salary
FROM titles t JOIN salaries s ON t.emp_no = s.emp_no
WHERE t.to_date = DATE '9999-01-01' AND s.to_date = DATE '9999-01-01'
GROUP BY t.title
"""

STAFF_SALARY_BY_YEAR_SQL = """
SELECT CAST(year(from_date) AS INTEGER) AS year, count(*) AS n_rows, avg(salary) AS avg_salary,
       max(salary) AS max_salary
FROM salaries GROUP BY 1
"""

STAFF_HEADCOUNT_BY_HIRE_YEAR_SQL = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, gender, count(*) AS n_employees
FROM employees GROUP BY 1, 2
"""

STAFF_LEAVER_LAST_SALARY_SQL = """
SELECT emp_no, max(to_date) AS left_date, arg_max(salary, from_date) AS last_salary
FROM salaries GROUP BY emp_no
HAVING count(*) FILTER (WHERE to_date = DATE '9999-01-01') = 0
"""

# The employee table's columns in table order, with its row count on every row.
STAFF_TABLE_PROFILE_SQL = """
SELECT c.column_name AS "column", c.type, n.n_rows
FROM (VALUES (1, 'emp_no', 'bigint'), (2, 'birth_date', 'date'), (3, 'first_name', 'string'),
             (4, 'last_name', 'string'), (5, 'gender', 'string'), (6, 'hire_date', 'date'))
     AS c(pos, column_name, type),
     (SELECT count(*) AS n_rows FROM employees) AS n
ORDER BY c.pos
"""

STAFF_PAY_TITLE_HISTORY_SQL = """
SELECT s.emp_no, t.title, s.salary, greatest(s.from_date, t.from_date) AS valid_from,
       CASE WHEN t.to_date IS NULL OR s.to_date < t.to_date THEN s.to_date ELSE t.to_date END AS valid_to
FROM salaries s JOIN titles t ON s.emp_no = t.emp_no
WHERE s.from_date < s.to_date AND (t.to_date IS NULL OR t.from_date < t.to_date)
  AND t.from_date < s.to_date AND (t.to_date IS NULL OR s.from_date < t.to_date)
"""

STAFF_TITLE_SURVIVAL_SQL = """
WITH spells AS (
  SELECT title, from_date, to_date, (SELECT min(n.from_date) FROM titles n WHERE n.emp_no = t.emp_no AND n.from_date > t.from_date
                                     AND n.from_date < DATE '2002-08-01') AS next
  FROM titles t WHERE from_date < DATE '2002-08-01'),
held AS (
  SELECT title, next IS NOT NULL AS moved,
         date_diff('day', from_date, coalesce(next, least(coalesce(to_date, DATE '2002-08-01'), DATE '2002-08-01'))) AS days FROM spells),
ends AS (
  SELECT title, days, count(*) AS n_moved,
         (SELECT count(*) FROM held h WHERE h.title = e.title AND h.days >= e.days AND h.days > 0) AS n_at_risk
  FROM held e WHERE moved AND days > 0 GROUP BY title, days)
SELECT title, CAST(days AS INTEGER) AS days, n_at_risk, n_moved,
       (SELECT product(1 - f.n_moved / f.n_at_risk) FROM ends f WHERE f.title = e.title AND f.days <= e.days) AS share_still_held
FROM ends e
"""

STAFF_PAY_GAP_SQL = """
WITH paid AS (
  SELECT title, gender, salary, 2002 - year(hire_date) - CAST(strftime(hire_date, '%m%d') > '0801' AS INTEGER) AS years
  FROM titles t JOIN salaries s USING (emp_no) JOIN employees USING (emp_no)
  WHERE t.to_date = DATE '9999-01-01' AND s.to_date = DATE '9999-01-01'),
alike AS (
  SELECT title, years, count(*) FILTER (WHERE gender = 'F') AS women,
         1 - avg(salary) FILTER (WHERE gender = 'F') / avg(salary) FILTER (WHERE gender = 'M') AS gap FROM paid GROUP BY ALL)
SELECT title, count(*) FILTER (WHERE gender = 'F') AS n_women, count(*) FILTER (WHERE gender = 'M') AS n_men,
       1 - avg(salary) FILTER (WHERE gender = 'F') / avg(salary) FILTER (WHERE gender = 'M') AS raw_gap,
       (SELECT sum(gap * women) / sum(women) FROM alike a WHERE a.title = p.title AND gap IS NOT NULL) AS adjusted_gap
FROM paid p GROUP BY title
"""
