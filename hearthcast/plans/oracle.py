"""Result statements in SQL for the exact jobs, used as independent checks.

Each ``sql/<job>.sql`` states in DuckDB SQL what the job of that name
returns, over the input tables registered as views under their names. The
shared definitions in ``sql/_prelude.sql`` are prepended to every statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def statement(name: str) -> str:
    prelude = _strip_comments((SQL_DIR / "_prelude.sql").read_text())
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    if body[:5].upper() == "WITH ":
        return f"WITH {prelude},\n{body[5:]}"
    return f"WITH {prelude}\n{body}"


def statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
