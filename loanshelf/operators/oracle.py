"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file computes the named query over views that carry
the table names, written independently of the Spark plan (for example
``NOT EXISTS`` where the plan uses an anti join). ``{other}`` stands for the
result of another query. The test suite compares the
two.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every SQL file shipped with the package."""
    folder = resources.files("loanshelf.operators") / "sql"
    texts = {entry.name[:-4]: entry.read_text(encoding="utf-8")
             for entry in sorted(folder.iterdir(), key=lambda e: e.name) if entry.name.endswith(".sql")}
    return {name: re.sub(r"\{([a-z]\w+)\}", lambda used: f"({texts[used[1]]})", text) for name, text in texts.items()}
