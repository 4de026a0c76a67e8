"""End-to-end jobs over the landed sports tables.

Each module builds DataFrame plans from the generic operators.  Some jobs
ship a DuckDB-dialect SQL statement of what they compute, as a ``.sql`` file
beside the module, used by the test-suite as an independent statement of the
result.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement stored beside the plans as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
