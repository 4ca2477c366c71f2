"""What the jobs return, stated in plain DuckDB SQL.

``sql/<job>.sql`` beside a job's module states its result in the most direct way, with no regard for
scale, and the tests hold the job to it. A file may select from other files by their names.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

_SQL_PACKAGES = ("driftline.plans", "driftline.streaming")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def get_job_sql(job: Callable[..., object]) -> str | None:
    """One self-contained query for ``job`` over the input tables; None if SQL cannot state its result."""
    statements = _load_sql_statements()
    if job.__name__ not in statements:
        return None
    needed: dict[str, None] = {}

    def include(name: str) -> None:
        for used in _TABLE_REFERENCE_PATTERN.findall(statements[name]):
            if used in statements and used not in needed:
                include(used)
        needed[name] = None

    include(job.__name__)
    named = ",\n".join(f"{name} AS (\n{statements[name]})" for name in needed)
    return f"WITH {named}\nSELECT * FROM {job.__name__}"


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for path in (files(package) / "sql").iterdir()
    }
