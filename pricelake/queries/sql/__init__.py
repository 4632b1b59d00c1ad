"""DuckDB reference implementations of the queries, used by the tests to verify results.

They are written for clarity, not for scale, and expect each input table as a view of the same name.
A ``{{name}}`` placeholder expands to the statement in ``name.sql``.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL for the query or shared subquery ``name``, expanding placeholders recursively."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements in this package."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}
