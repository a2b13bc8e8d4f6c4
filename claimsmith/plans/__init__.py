"""The jobs and their stages, as pure functions from DataFrames to DataFrames."""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what query ``name`` returns, used to cross-check it.

    A statement may embed another one as a subquery by writing ``<<other_name>>``.
    """
    return expand_sql((SQL_DIR / f"{name}.sql").read_text())


def expand_sql(text: str) -> str:
    """Replace every ``<<name>>`` in a statement by the statement of query ``name``."""
    while "<<" in text:
        start = text.index("<<")
        end = text.index(">>", start)
        inner = reference_sql(text[start + 2:end].strip())
        body = "\n".join(line for line in inner.splitlines() if not line.lstrip().startswith("--"))
        text = text[:start] + body + text[end + 2:]
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
