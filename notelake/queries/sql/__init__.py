"""Reference implementations of the entry points in DuckDB SQL, used by tests to verify results.

The statements reference the input tables by name. `${name}` is a placeholder for the statement or
expression in `name.sql`.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load `name.sql`, recursively expanding its placeholders into subqueries."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
