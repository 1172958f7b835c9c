"""Reference DuckDB SQL for validating the results of the exact deduplication queries."""

from importlib.resources import files

_SQL_DIR = files("triplake.llm") / "sql"

REPEATED_PASSAGES_SQL = (_SQL_DIR / "repeated_passages.sql").read_text(encoding="utf-8")
JACCARD_GROUPS_SQL = (_SQL_DIR / "jaccard_groups.sql").read_text(encoding="utf-8")
