"""Reference implementations of the jobs in DuckDB SQL, used to validate the Spark results.

Each package keeps its statements in its `sql` folder. They express the business rules as directly as possible,
with no regard for scale, and read the source tables as views of the same names. A first line of the form
`-- uses: a, b` declares dependencies on other statements, which the file reads as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statements(**overrides: str) -> dict[str, str]:
    """Load all SQL statements, keyed by file stem, with their dependencies inlined as CTEs.

    `overrides` adds statements or replaces those loaded from files.
    """
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
    sql_by_name |= overrides

    def resolve_dependencies(name: str) -> list[str]:
        first_line = sql_by_name[name].partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return list(
            dict.fromkeys(
                [
                    *(
                        dep
                        for direct_dep in direct_deps
                        for dep in resolve_dependencies(direct_dep)
                    ),
                    name,
                ]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
