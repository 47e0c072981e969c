"""Reference SQL defining each job's expected output, written for DuckDB independently of the Spark code.

A job's query is stored in ``sql/<job>.sql`` next to its module. A ``$name`` placeholder expands to the shared
subquery in ``plans/sql/shared/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"


def load_job_sql(job: Callable) -> str | None:
    """Return a job's expanded reference SQL, or None if it has none (jobs with estimated or trained results)."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{_expand_sql_includes(_SHARED_SQL_DIR / f'{match[1]}.sql')})",
        text,
    )
