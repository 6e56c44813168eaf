"""DuckDB SQL reference implementations, used to verify query results independently.

Each ``<name>.sql`` implements the query of that name as simply as possible, without regard to scale.
It may use the CTEs in ``shared/`` and the macros below; ``render_statement`` assembles the full SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

from plotmill.functions.cells import MISSING_TOKENS

_SQL_DIR = Path(__file__).parent
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

# SQL files call a macro as NAME(argument); @ is the placeholder for the argument.
_MACROS = {
    "IS_MISSING": f"(@ IS NULL OR @ IN ({_MISSING_TOKENS_SQL}))",
    "AS_TEXT": "CASE WHEN NOT IS_MISSING(@) THEN @ END",
    "AS_INTEGER": r"""CASE WHEN regexp_full_match(@, ' *[+-]?[0-9]+(\.0*)? *')
        THEN TRY_CAST(regexp_extract(@, '[+-]?[0-9]+') AS INTEGER) END""",
    "AS_NUMBER": r"""CASE WHEN isfinite(TRY_CAST(@ AS DOUBLE))
        AND regexp_full_match(@, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN TRY_CAST(@ AS DOUBLE) END""",
    "AS_DATE": r"""CASE
        WHEN regexp_full_match(@, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
        THEN try_strptime(trim(@, ' ')[:10], '%Y-%m-%d')
        WHEN regexp_full_match(@, ' *\d\d?/\d\d?/\d{4} *')
        THEN try_strptime(trim(@, ' '), '%m/%d/%Y') END::DATE""",
    "AS_BIT": """CASE
        WHEN IS_MISSING(@) THEN NULL
        WHEN @ IN ('0', '1') THEN TRY_CAST(@ AS INTEGER)
        WHEN NOT bool_or(@ IN ('TRUE', 'FALSE', 'Y', 'N')) OVER (PARTITION BY packet_id) THEN NULL
        WHEN bool_or(@ = '0') OVER (PARTITION BY packet_id) AND @ LIKE '%0%' THEN 0
        WHEN bool_or(@ IN ('TRUE', 'FALSE')) OVER (PARTITION BY packet_id)
        THEN CASE WHEN @ LIKE '%TRUE%' THEN 1 WHEN @ LIKE '%FALSE%' THEN 0 END
        ELSE CASE WHEN @ LIKE '%Y%' THEN 1 WHEN @ LIKE '%N%' THEN 0 END END""",
    "CLEANED": r"""regexp_replace(replace(@, chr(160), ''),
        '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g')""",
    "WITHIN": """(
        WITH scan_lines AS MATERIALIZED (
            SELECT y, min(least(x1, x2)) AS west, max(greatest(x1, x2)) AS east, list(e) AS edges
            FROM (SELECT DISTINCT y FROM @)
            JOIN polygon_edges e ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
            GROUP BY y, polygon_id
        )
        SELECT x, y, polygon_id, layer
        FROM (
            SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
            FROM (
                SELECT x, y, unnest(edges, recursive := true)
                FROM (SELECT DISTINCT x, y FROM @) JOIN scan_lines USING (y)
                WHERE x BETWEEN west AND east
            )
        )
        GROUP BY ALL
        HAVING count_if((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1
            AND NOT bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
    )""",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_statement(query_name: str) -> str:
    """Render a query as one self-contained statement over views named after the data directory's tables."""
    ctes: dict[str, str] = {}

    def expand_template(path: Path) -> str:
        sql = path.read_text(encoding="utf-8")
        while _MACRO_CALL_PATTERN.search(sql):
            sql = _MACRO_CALL_PATTERN.sub(
                lambda match: _MACROS[match[1]].replace("@", match[2]), sql
            )
        for cte_path in sorted((_SQL_DIR / "shared").glob("*.sql")):
            if cte_path.stem not in ctes and re.search(rf"\b{cte_path.stem}\b", sql):
                ctes[cte_path.stem] = expand_template(cte_path)
        return sql

    ctes["answer"] = expand_template(_SQL_DIR / f"{query_name}.sql")
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM answer"
