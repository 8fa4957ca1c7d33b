"""Load the jobs' reference queries, which are written in DuckDB SQL over views of the inputs."""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]
_SHARED_CTES_PATH = Path(__file__).with_name("terms.sql")


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs (records, deaths, grid, etc.) to make a statement runnable."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Return every reference query, including the shared CTEs, keyed by result name."""
    paths = sorted(
        path for path in _PACKAGE_DIR.rglob("*.sql") if path != _SHARED_CTES_PATH
    )
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8")) for path in paths
    }
