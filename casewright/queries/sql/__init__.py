"""DuckDB reference queries for the named jobs, independent of Spark. The tests compare both sets of results.

Each file contains one job's query. A query may reference the shared relations in ``shared/``, each defined in a file
named after the relation. The relations it depends on are prepended as common table expressions (CTEs).
"""

import re
from importlib.resources import files

# Listed in dependency order: each relation may reference the ones before it.
SHARED_RELATIONS = (
    "typed_rows",
    "first_rows",
    "newest_rows",
    "product_facts",
    "requested_sections",
    "requested_keys",
    "section_packets",
    "current_drafts",
)


def list_sql_jobs() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def get_equivalent_sql(job_name: str) -> str:
    """Return the job's query as one self-contained SQL statement over views named after the input tables."""
    query = files(__name__).joinpath(f"{job_name}.sql").read_text("utf-8")
    ctes = []
    for name in reversed(SHARED_RELATIONS):
        if re.search(rf"\b{name}\b", "".join([query, *ctes])):
            body = files(__name__).joinpath("shared", f"{name}.sql").read_text("utf-8")
            ctes.insert(0, f"{name} AS (\n{body})")
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )
