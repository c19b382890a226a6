"""Reference SQL for job results, to be run in DuckDB with the datasets registered as views."""

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")
_SHARED_TABLES_NAME = "shared_tables"


def load_sql_definitions(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load each ``.sql`` file in ``folder`` by name, as one statement including the shared CTEs."""
    shared_sql = (SQL_FOLDER / f"{_SHARED_TABLES_NAME}.sql").read_text(encoding="utf-8")
    return {
        file.stem: f"{shared_sql}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for file in sorted(folder.glob("*.sql"))
        if file.stem != _SHARED_TABLES_NAME
    }
