"""Reference SQL, one file per table or report, stating what each build returns.

Files read the bronze tables by name and may read silver or gold tables, each
named after the file of this folder that defines it (``silver_sales``,
``dim_products``, ...); a ``-- uses:`` line lists them.  :func:`reference_sql`
inlines those definitions, so the result runs over the bronze tables alone.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names with reference SQL."""
    return sorted({p.stem for p in _HERE.glob("*.sql")} | {"refresh_warehouse"})


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    for line in _text(name).splitlines():
        if line.startswith("-- uses:"):
            return [t.strip() for t in line[len("-- uses:"):].split(",") if t.strip()]
    return []


def _dependencies(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)


_DUCK_TYPES = {"long": "BIGINT", "integer": "INTEGER", "string": "VARCHAR", "date": "DATE",
               "timestamp_ntz": "TIMESTAMP"}


def over_landing(sql: str) -> str:
    """``sql`` with each bronze table name meaning the rows that the landing
    extracts (table ``extract_lines``) load into it."""
    from tierwise.schemas import BRONZE

    ctes = [f"landing_lines AS (\n{_text('landing_lines')}\n)",
            "refused_files AS (SELECT path FROM landing_lines GROUP BY path HAVING count(reason) > 10)"]
    for table, schema in BRONZE.items():
        cols = []
        for i, f in enumerate(schema.fields, start=1):
            t = _DUCK_TYPES[f.dataType.typeName()]
            value = f"nullif(f[{i}], '')"
            if t == "DATE":
                value = f"CAST(strptime({value}, '%Y-%m-%d') AS DATE)"
            elif t == "TIMESTAMP":
                value = f"strptime({value}, '%Y-%m-%d')"
            elif t != "VARCHAR":
                value = f"CAST({value} AS {t})"
            cols.append(f"{value} AS {f.name}")
        ctes.append(
            f"{table} AS (SELECT {', '.join(cols)} FROM landing_lines WHERE table_name = '{table}' "
            "AND is_data AND reason IS NULL AND path NOT IN (SELECT path FROM refused_files))"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)"


@cache
def reference_sql(name: str) -> str:
    """SQL for ``name`` over the bronze tables, with every layer table it reads inlined."""
    if name == "refresh_warehouse":
        return over_landing(reference_sql("warehouse_row_counts"))
    deps: list[str] = []
    _dependencies(name, deps)
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)"
