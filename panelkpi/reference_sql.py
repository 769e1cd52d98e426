"""Reference SQL: each query restated in plain SQL over the raw tables, for testing.

Every query that has a fixed answer has a ``<name>.sql`` file beside the module that
builds it.  A file is one ``SELECT`` over the tables ``submission_files``,
``submission_lines`` and ``expected_figures`` or over other named statements, which it
lists on a first line ``-- needs: a, b``.  ``reference_sql(name)`` puts a statement and
everything it needs into one self-contained query with a ``WITH`` list, ready to run
on DuckDB against the same Parquet tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("sources", "operators")


@cache
def _files() -> dict[str, Path]:
    found = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            found[path.stem] = path
    return found


def _parse(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    needs: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return needs, "\n".join(body).strip()


def available() -> list[str]:
    """Names of all statements."""
    return sorted(_files())


def reference_sql(name: str) -> str:
    """One self-contained query for ``name``, with its dependencies as common table expressions."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...] = ()) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"circular statements: {' -> '.join(stack + (n,))}")
        for dep in _parse(n)[0]:
            visit(dep, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_parse(n)[1]}\n)" for n in order[:-1]]
    final = _parse(name)[1]
    return f"WITH {',\n'.join(ctes)}\n{final}" if ctes else final
