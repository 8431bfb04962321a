"""DuckDB reference SQL that defines the expected results of the built-in queries.

Each query has a SQL file of the same name in the ``sql`` directory next to its code. All statements
build on the shared CTEs in ``terms.sql`` and read the dataset's tables through views of the same names.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent


def load_expected_sql(root: Path = PACKAGE) -> dict[str, str]:
    """Load the full reference SQL for each query that has one under ``root``, keyed by query name."""
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    return f"{(PACKAGE / 'terms.sql').read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement}\n)"
