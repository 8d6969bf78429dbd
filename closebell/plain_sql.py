"""Reference DuckDB SQL statements that the tests use to verify query results.

Each statement is stored in the ``sql`` folder next to its query, reads input tables by name, and
may reference another statement as ``$name``. They favour readability over performance.
"""

from pathlib import Path
from string import Template

STATEMENT_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining the statements it references."""
    template = Template(STATEMENT_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_statement(ref)})" for ref in template.get_identifiers()}
    )
