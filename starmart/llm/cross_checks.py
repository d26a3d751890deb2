"""DuckDB reference SQL for the queries that SQL can express. Expects views with the same names as the tables."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

EXACT_TOP_K_SEARCH_SQL = (_SQL_DIR / "exact_top_k_search.sql").read_text()
LINE_DEDUP_SQL = (_SQL_DIR / "line_dedup.sql").read_text()
