"""Reference SQL queries that define the expected job output.

A ``<job>.sql`` file next to a job's code defines its result in DuckDB SQL, over views named after
the input tables. The queries are not meant to scale. Tests compare job output against them.
"""

from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Return the reference SQL of each job that has one, keyed by job name."""
    paths = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
