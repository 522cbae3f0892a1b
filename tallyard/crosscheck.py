"""DuckDB reference queries for independently validating job results.

Each query is a ``.sql`` file next to its job and reads the source tables as views. To keep the
files short, ``{name}`` references the result of ``name.sql``, and ``@macro(column)`` expands to
one of the SQL macros below.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).with_name("plans")

# DuckDB rounds a double from its binary value, so cast it to its shortest decimal string first.
SQL_MACROS = {
    "cents": "CASE WHEN isfinite(#) AND abs(#) < 1e15 THEN #::VARCHAR::DECIMAL(18,2) END",
    "money": """CASE WHEN isnan(#) THEN NULL
                     WHEN # >= 1e15 THEN 999999999999999.99
                     WHEN # <= -1e15 THEN -999999999999999.99
                     ELSE #::VARCHAR::DECIMAL(18,2) END""",
    "rate": """CASE WHEN isnan(#) THEN NULL
                    WHEN # >= 9999.9999 THEN 9999.9999
                    WHEN # <= -9999.9999 THEN -9999.9999
                    ELSE #::VARCHAR::DECIMAL(8,4) END""",
    "total": "coalesce(sum(#), 0)::DECIMAL(38,2)",
    "is_number": r"""(length(#) <= 25 AND regexp_full_match(
                         #, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *'))""",
    "is_missing": "(# IS NULL OR (length(#) <= 25 AND lower(trim(#, ' ')) = 'nan'))",
    "is_invalid": "(NOT @is_missing(#) AND NOT @is_number(#))",
    "typed": """CASE WHEN NOT @is_number(#) THEN NULL
                     WHEN TRY_CAST(# AS DOUBLE) >= 1e15 THEN 999999999999999.99
                     WHEN TRY_CAST(# AS DOUBLE) <= -1e15 THEN -999999999999999.99
                     ELSE TRY_CAST(# AS DECIMAL(18,2)) END""",
    "wall_clock": r"""CASE WHEN regexp_full_match(#, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|'
                                || 'T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?)?')
                            AND substr(#, 12, 2) <> '24'
                           THEN TRY_CAST(substr(#, 1, 19) AS TIMESTAMP) END""",
}


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query from ``<name>.sql``, including its dependencies as CTEs."""
    files = {
        file.stem: file
        for root in (_PLANS_DIR, *extra_dirs)
        for file in root.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            ctes[cte_name] = re.sub(
                r"\{([a-z_]+)\}", lambda match: add_cte(match[1]), sql
            )
        return cte_name

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return _expand_macros(f"WITH {cte_sql}\nSELECT * FROM {name}")


def _expand_macros(sql: str) -> str:
    def expand(match: re.Match) -> str:
        return _expand_macros(SQL_MACROS[match[1]].replace("#", match[2]))

    return re.sub(r"@(\w+)\(([\w.]+)\)", expand, sql)
