"""Reference SQL for cross-checking query results on a second engine (DuckDB).

Each statement is stored in the `sql` directory of its query's package and reads the source tables by name.
It can include another statement as a subquery with `{{package/name}}`.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+/\w+)\}\}")


def load_crosscheck_sql(name: str) -> str:
    """Load the SQL statement `package/name`, recursively expanding its includes."""
    package, statement_name = name.split("/")
    sql = (files("revloom") / package / "sql" / f"{statement_name}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE_PATTERN.sub(lambda match: f"({load_crosscheck_sql(match[1])})", sql)
