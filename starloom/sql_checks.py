"""DuckDB reference queries that define the expected result of each job.

The queries are in the `sql` folder next to each job's code. They favor readability over
scalability, and the tests compare job output against them.
"""

import re
from pathlib import Path

INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_expected_sql(name: str) -> str:
    """Load the query in `name`.sql and expand its includes."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ${name} placeholder with the named query, wrapped as a subquery."""
    return INCLUDE_PATTERN.sub(lambda match: f"(\n{load_expected_sql(match[1])})", sql)
