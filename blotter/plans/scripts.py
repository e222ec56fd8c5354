"""Running a user's file of SQL statements and keeping every result."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

# Quoted text and comments, in which a semicolon ends nothing; then a semicolon; then anything else.
_PARTS = re.compile(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|`[^`]*`|--[^\n]*|/\*.*?\*/|;|.""", re.DOTALL)

EXAMPLE_SCRIPT = """
SELECT Category, COUNT(*) AS n FROM incident_reports GROUP BY Category;
SELECT PdDistrict, COUNT(*) AS n FROM incident_reports GROUP BY PdDistrict;
SELECT no_such_column FROM incident_reports; -- recorded as failed; the rest still runs
SELECT COUNT(*) AS n FROM incident_reports WHERE Descript LIKE '%;%'
"""


def split_statements(script: str) -> list[str]:
    """The statements of a script; those of white space and comments alone are left out."""
    statements, text, code = [], "", False
    for part in [*_PARTS.findall(script), ";"]:
        if part == ";":
            if code:
                statements.append(text.strip())
            text, code = "", False
        else:
            text += part
            code = code or not (part.isspace() or part.startswith(("--", "/*")))
    return statements


def storable(result: DataFrame) -> DataFrame:
    """``result`` in a form that a table file takes: a repeated column name gets its place added, and untyped nulls become text."""
    seen: set[str] = set()
    names = []
    for place, name in enumerate(result.columns, 1):
        while name.lower() in seen:
            name = f"{name}_{place}"
        seen.add(name.lower())
        names.append(name)
    named = result.toDF(*names)
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    return named.select(*[F.col(quoted(f.name)).cast("string").alias(f.name) if isinstance(f.dataType, NullType) else quoted(f.name) for f in named.schema])


def run_script(spark: SparkSession, raw: DataFrame, script: str, out_folder: str) -> DataFrame:
    """Run a script over the raw table, named ``incident_reports``, and store each result as its own table.

    Results go to ``<out_folder>/statement_<number>``. A failing statement is recorded and the rest still run.
    Returns ``statement_no, succeeded, n_rows, result_columns, error``, which is stored as ``<out_folder>/log`` too.
    """
    raw.createOrReplaceTempView("incident_reports")
    log = []
    for number, statement in enumerate(split_statements(script), 1):
        try:
            result, n = spark.sql(statement), 0
            if result.columns:
                table = storable(result)
                table.write.mode("overwrite").parquet(f"{out_folder}/statement_{number}")
                n = spark.read.schema(table.schema).parquet(f"{out_folder}/statement_{number}").count()
            log.append((number, True, n, result.columns, None))
        except (PySparkException, Py4JJavaError) as error:
            log.append((number, False, None, None, str(error)))
    rows = spark.createDataFrame(log, "statement_no int, succeeded boolean, n_rows long, result_columns array<string>, error string")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{out_folder}/log")
    return rows
