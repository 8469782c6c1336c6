"""Reference SQL definitions of the library's results, in the DuckDB dialect.

Each definition is stored in a `sql` folder next to its Spark implementation and favors clarity
over scalability. The tests validate the Spark output against them. A first line of
`-- uses: a, b` makes other definitions available as common table expressions.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def definition(name: str) -> str:
    """Return the self-contained SQL query for `name` over the input tables, with dependencies inlined as CTEs."""
    sql = _files()[name].read_text(encoding="utf-8")
    if not sql.startswith(_USES_PREFIX):
        return sql
    dependencies, body = sql.removeprefix(_USES_PREFIX).split("\n", 1)
    ctes = ",\n".join(
        f"{dep.strip()} AS (\n{definition(dep.strip())})"
        for dep in dependencies.split(",")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
