"""Reference SQL statements for testing query results against a second engine."""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def list_statement_names() -> list[str]:
    """List the names of all reference queries and their shared intermediate relations."""
    return list(_files())


def statement(name: str) -> str:
    """Return the named statement with its dependencies, ready to run on views of the input tables."""
    return with_dependencies(_read_statement(name))


def with_dependencies(sql: str) -> str:
    """Prepend the dependencies declared in a statement's `-- uses:` line as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_statement(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_statement(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    """Return a statement's transitive dependencies, each listed after its own dependencies."""
    lines = (
        line.removeprefix(_USES_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
    )
    direct_deps = [name.strip() for line in lines for name in line.split(",")]
    return [
        dep
        for name in direct_deps
        for dep in [*_resolve_dependencies(_read_statement(name)), name]
    ]
