"""Reference SQL (DuckDB dialect) that states several metrics from their set definitions.

The statements run over views named like the input tables. They are slow,
brute-force formulations kept to test the Spark plans against, not to run at scale.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files("cohortlens.plans").joinpath(f"{name}.sql").read_text()


def requirements(name: str) -> list[str]:
    """Statements this one builds on, from its ``-- requires: a, b`` line."""
    for line in _text(name).splitlines():
        if line.startswith("-- requires:"):
            return [r.strip() for r in line.split(":", 1)[1].split(",") if r.strip()]
    return []


def load(name: str) -> str:
    """Runnable text of ``<name>.sql``, with the statements it requires inlined as CTEs."""
    deps: list[str] = []

    def visit(n: str) -> None:
        for d in requirements(n):
            visit(d)
            if d not in deps:
                deps.append(d)

    visit(name)
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("cohortlens.plans").iterdir() if p.name.endswith(".sql"))
