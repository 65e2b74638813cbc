"""Reference SQL definitions of the queries that have an exact result.

Each file implements the query of the same name in DuckDB SQL and is not optimized for scale.
The files serve as documentation and produce the expected results for tests. Within a file,
``$other`` references the result of ``other.sql``.
"""

from importlib.resources import files
from string import Template


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, including shared subqueries."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def load_definition(name: str) -> str:
    """Load a definition as a self-contained SQL statement over the data directory's tables."""
    return expand_references(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_references(statement: str) -> str:
    """Replace each ``$name`` reference with its definition as a subquery."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{load_definition(name)})" for name in template.get_identifiers()}
    )
