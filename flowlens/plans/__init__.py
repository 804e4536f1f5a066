"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the tables it needs, applies the operators and returns a
DataFrame. Jobs that stream or train write under the session's shared
checkpoint folder and return what they wrote.
"""

from pathlib import Path


def sql_statement(name: str) -> str:
    """The plain-SQL statement of what job `name` returns, kept beside the job's code.

    Each statement reads the tables under their own names; the test suite runs
    it in an embedded SQL engine and compares the rows with the Spark job.
    """
    return (Path(__file__).parent / f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))
