"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL what one job returns, over views named
after the input tables. A first line ``-- blocks: a, b`` names shared building blocks
from ``sql/blocks/``; they are prepended as common table expressions in that order, or put
wherever the statement says ``$blocks``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available(sql_dir: Path | str = SQL_DIR) -> list[str]:
    """Names of the jobs that have reference SQL in ``sql_dir``."""
    return sorted(p.stem for p in Path(sql_dir).glob("*.sql"))


def reference_sql(name: str, sql_dir: Path | str = SQL_DIR) -> str:
    """The complete reference SQL of job ``name``, building blocks included.

    Building blocks always come from this package's ``sql/blocks``.
    """
    text = (Path(sql_dir) / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    blocks: list[str] = []
    if first.startswith("-- blocks:"):
        blocks = [b.strip() for b in first.split(":", 1)[1].split(",") if b.strip()]
    body = _strip_comments(text).strip()
    if not blocks:
        return body
    ctes = ",\n".join(
        f"{b} AS (\n{_strip_comments((SQL_DIR / 'blocks' / f'{b}.sql').read_text()).strip()}\n)"
        for b in blocks)
    if "$blocks" in body:
        return body.replace("$blocks", ctes)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
