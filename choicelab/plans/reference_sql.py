"""Loader for the reference SQL kept beside the jobs.

Some jobs have a plain SQL statement of what they return, written for any
engine that registers the tables as views under their own names. The tests
run those statements in DuckDB and compare their rows with the job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()
