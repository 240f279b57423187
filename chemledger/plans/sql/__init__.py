"""Reference SQL of the table jobs, one file per job, named after it.

Each file states in plain SQL what its job returns over tables registered
under their own names (chem_registry, inhouse_compounds, feed_files, ...).
Tests run them on an independent engine and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every ``.sql`` file of this folder."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
