"""DuckDB statements of what the queries return, as an independent check.

Each ``plans/sql/<query>.sql`` holds the final SELECT of one query; it runs
after the steps of ``published_tables.sql``, which restate the cleaning and
publishing rules over the raw tables. The views the statements read are
named after the tables: ``raw_customers``, ``raw_products``, ``raw_orders``,
``raw_orderlines``, ``orderline_changes`` and ``price_updates``.
"""

from importlib import resources

_PRELUDE = "published_tables"


def _read(name: str) -> str:
    return resources.files("tillbook.plans").joinpath("sql", f"{name}.sql").read_text()


def oracle_queries() -> dict:
    """Query name to a complete DuckDB statement."""
    prelude = _read(_PRELUDE)
    folder = resources.files("tillbook.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        name = entry.name[:-4]
        if not entry.name.endswith(".sql") or name == _PRELUDE:
            continue
        out[name] = f"{prelude}\nSELECT * FROM (\n{entry.read_text()}\n) AS result\n"
    return out
