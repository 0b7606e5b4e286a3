"""Reference SQL queries that define the expected output of the jobs.

Most jobs have a `.sql` file next to their code, written for DuckDB and favouring clarity over
scalability. It serves as the job's specification, and the tests compare the two results.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the named query. It expects each input table to be a view of the same name."""
    (sql_file,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    shared_ctes = (_PACKAGE_DIR / "operators" / "entries.sql").read_text(
        encoding="utf-8"
    )
    return (
        f"WITH\n{shared_ctes}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
    )
