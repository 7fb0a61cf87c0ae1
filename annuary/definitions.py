"""Reference implementations of the predefined queries in plain DuckDB SQL.

Each package keeps its definitions in its ``sql`` directory. They are not meant to scale; the
tests run them over the same tables and compare the results with Spark's. A line such as
``-- uses: a, b`` includes other definitions as CTEs, and the ``{number}`` and ``{padding}``
placeholders are replaced with the regex patterns below.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

_PATTERNS = {
    "number": r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'",
    "padding": r"'^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$'",
}


def load_definitions(extra_roots: Iterable[Path] = ()) -> dict[str, str]:
    """Map each definition name to a single SQL statement that reads only the input tables."""
    roots = [Path(__file__).parent, *extra_roots]
    files = [path for root in roots for path in root.glob("*/sql/*.sql")]
    queries = {
        path.stem: path.read_text("utf-8").format_map(_PATTERNS) for path in files
    }

    def resolve_deps(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(queries[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(cte for dep in deps for cte in (*resolve_deps(dep), dep))
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{queries[cte]})" for cte in (*resolve_deps(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(queries)}
