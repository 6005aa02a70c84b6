"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file in ``vaultline/plans/sql`` is named after the query it
states and reads the delivered tables as views of the same names. The tests
compare the Spark query with it. A line ``-- include: NAME.sql`` stands for
the text of that shared file (common table expressions of typed feeds).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a reference statement."""
    folder = resources.files("vaultline.plans") / "sql"
    out = {}
    if folder.is_dir():
        for item in sorted(folder.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql") and not item.name.startswith("_"):
                out[item.name[:-4]] = _expand(folder, item.read_text(encoding="utf-8"))
    return out


def _expand(folder, text: str) -> str:
    lines = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            lines.append((folder / line[len("-- include: "):].strip()).read_text(encoding="utf-8"))
        else:
            lines.append(line)
    return "\n".join(lines)
