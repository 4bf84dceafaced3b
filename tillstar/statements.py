"""Reference DuckDB SQL for the reports, stored in ``.sql`` files next to their code.

Each statement defines a report's output without optimizing for scale. It serves as a readable
specification and gives the tests an independent expected result.
"""

import re
from pathlib import Path


def list_statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Return the SQL in ``<name>.sql``, with each ``${other}`` reference inlined as a subquery."""
    sql = list_statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
