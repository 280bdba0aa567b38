"""DuckDB reference queries that define the expected job output independently of the Spark code.

Each file is named after the result it computes and reads the input tables through views of the
same name. ``@name`` expands to the query in ``name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    query = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_sql(match[1])})", query)
