"""Load the SQL files bundled with the query modules."""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def expand_sql_references(statement: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a parenthesized subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )


def load_sql(name: str) -> str:
    """Load the named SQL file and expand it into a self-contained statement over the raw tables."""
    sql_path = next(_FOLDER.glob(f"*/{name}.sql"), None)
    if sql_path is None:
        raise FileNotFoundError(f"No statement is named {name}")
    return expand_sql_references(sql_path.read_text(encoding="utf-8"))
