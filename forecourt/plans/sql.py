"""Ad hoc SQL queries and the SQL equivalents of jobs."""

import inspect
import re
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.catalog import CATALOG_LISTS
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import ALL_TABLES
from forecourt.sources.warehouse import Warehouse


def sql_query(
    spark: SparkSession,
    source: Source,
    query: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Query the source's tables by unqualified name, binding ``args`` to ``:name`` parameters.

    A warehouse also exposes current snapshots of ``catalog_tables`` and ``catalog_columns``.
    Table names are scoped to this query. No temporary view is left in the session or replaced.
    """
    inputs = Inputs(spark, source)
    tokens = set(re.findall(r"\w+", query.lower()))
    tables = {
        table.name: inputs[table]
        for table in ALL_TABLES
        if table.name in tokens and inputs.has(table)
    }
    if isinstance(source, Warehouse):
        tables |= {
            name: read(source) for name, read in CATALOG_LISTS.items() if name in tokens
        }
    if not tables:
        return spark.sql(query, args)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    body = query.rstrip("; \n").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{body}\n)", args, **tables)


def equivalent_sql(job: Callable) -> str | None:
    """Return the SQL equivalent of a job with default parameters, or None if there is none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
