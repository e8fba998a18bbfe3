"""Reference implementations of the plans in DuckDB SQL.

Each file holds one SELECT over the source tables and is named after its result. A first line such
as ``-- uses: body_passes, real_defects`` declares dependencies on other files, whose results it can
then query by name. The tests compare every plan with its reference SQL; nothing here runs on Spark.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return all SQL statements keyed by name, with their dependencies included as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        f.stem: f.read_text("utf-8") for folder in folders for f in folder.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        first_line = sql_by_name[name].partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_USES_DIRECTIVE).split(",")
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return [
            *(
                resolved
                for dep in direct_deps
                for resolved in resolve_dependencies(dep.strip())
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = (
            f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
