"""Reference implementations in plain DuckDB SQL over the exported tables.

Each `.sql` file sits next to the code that computes the same result and defines that result without
optimizing for scale. The tests compare the two. The SQL assumes finite amounts.
"""

from importlib.resources import files

_LAYERS = (
    "bronze_trips",
    "bronze_lookup",
    "checked_trips",
    "valid_trips",
    "silver_trips",
    "silver_lookup",
    "gold_metrics",
    "file_counters",
)


def read_sql_file(package: str, name: str) -> str:
    """Return the contents of a package's `<name>.sql`."""
    return files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_layer_ctes(
    query: str, trips: str = "FROM raw_trips", zones: str = "FROM zone_lookup"
) -> str:
    """Wrap `query` with a CTE for each layer, built from the `trips` and `zones` source queries."""
    ctes = {"delivered_trips": trips, "delivered_zones": zones}
    ctes |= {name: read_sql_file("farelake.operators", name) for name in _LAYERS}
    definitions = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)"


def build_sql_statement(package: str, name: str, **source_queries: str) -> str:
    """Build a self-contained statement from a package's `<name>.sql`."""
    return with_layer_ctes(read_sql_file(package, name), **source_queries)
