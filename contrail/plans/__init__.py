"""Jobs over a delivery folder: each takes (spark, folder) and returns a DataFrame.

Some jobs have reference SQL beside them (``<name>.sql``), written for DuckDB
over the same feed tables registered as views; tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """The reference SQL stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()
