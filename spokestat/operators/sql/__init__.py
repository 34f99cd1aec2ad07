"""Reference SQL (DuckDB dialect) stating what each report returns.

The files are independent statements of the reports' definitions over the
input tables registered as views (``legacy_trips``, ``monthly_rides``,
``scenario_grid``). Tests run them in DuckDB and compare with the Spark
results. A file may start with ``-- uses: a, b``; :func:`load` then provides
those statements as common table expressions of the same names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def load(name: str) -> str:
    """The statement ``name`` with every table it uses inlined as a CTE."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses((_HERE / f"{n}.sql").read_text(encoding="utf-8")):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return text
    ctes = ",\n".join(f"{d} AS (\n{(_HERE / f'{d}.sql').read_text(encoding='utf-8')}\n)" for d in order)
    return f"WITH {ctes}\n{text}"
