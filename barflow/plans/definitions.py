"""Reference SQL definitions of the jobs' results, in DuckDB's dialect, over the input tables.

The queries specify what a job returns and are not optimised for scale. Tests compare each job's
output with its definition. A ``-- uses: a, b`` directive includes the named subqueries from
``sql/shared`` as CTEs, falling back to the job definitions with those names.
"""

import re
from importlib.resources import files

_SQL_DIR = files("barflow.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_job_sql(job_name: str) -> str:
    """Load a job's SQL definition as one self-contained query."""
    return with_shared_subqueries(
        (_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8")
    )


def with_shared_subqueries(query: str) -> str:
    """Prefix a query with CTEs for its direct and transitive subquery dependencies."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in ctes:
                paths = (_SQL_DIR / "shared" / f"{name}.sql", _SQL_DIR / f"{name}.sql")
                body = next(path for path in paths if path.is_file()).read_text(
                    encoding="utf-8"
                )
                resolve_dependencies(body)
                ctes[name] = body

    resolve_dependencies(query)
    if not ctes:
        return query
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
