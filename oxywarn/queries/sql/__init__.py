"""DuckDB SQL versions of the queries, used as an independent reference in tests.

Each file contains one ``SELECT`` over the input tables and other files, referenced by name in
braces. Files named ``*_columns`` are select lists and are inlined. A leading ``-- with A as B``
line substitutes ``B`` for ``A`` in all of the file's dependencies.
"""

import re
from importlib import resources

_REFERENCE_PATTERN = re.compile(r"\{([a-z]\w*)\}")
_SUBSTITUTION_PATTERN = re.compile(r"^-- with (\w+) as (\w+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all SQL files, without the extension."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build the SQL statement for ``name``, with its dependencies as common table expressions."""
    substitutions = dict(_SUBSTITUTION_PATTERN.findall(_read_sql(name)))
    cte_bodies: dict[str, str] = {}

    def resolve_reference(ref: str) -> str:
        if ref.endswith("_columns"):
            return _read_sql(ref).strip()
        ref = substitutions.get(ref, ref)
        if ref not in cte_bodies:
            cte_bodies[ref] = _REFERENCE_PATTERN.sub(
                lambda match: resolve_reference(match[1]), _read_sql(ref)
            )
        return ref

    resolve_reference(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
