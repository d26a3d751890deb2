"""DuckDB reference queries for cross-checking job results. They read views named after the input tables."""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def load_cross_check_queries() -> dict[str, str]:
    """Load the available reference queries with their shared views included, keyed by job name."""
    files = sorted(
        (entry for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): prepend_shared_views(entry.read_text("utf-8"))
        for entry in files
    }


def prepend_shared_views(query: str) -> str:
    """Prepend the query's direct and transitive view dependencies from ``sql/shared`` as CTEs."""
    views: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
            view_path = _SQL_DIR / "shared" / f"{name}.sql"
            if name not in views and view_path.is_file():
                definition = view_path.read_text("utf-8")
                collect_dependencies(definition)
                views[name] = definition

    collect_dependencies(query)
    if not views:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
