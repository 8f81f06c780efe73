"""DuckDB statements of the jobs that have one, keyed by job name."""

from __future__ import annotations

from storeledger import jobs
