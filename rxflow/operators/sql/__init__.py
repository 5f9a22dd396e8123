"""Reference SQL (DuckDB dialect) stating what some reports return.

Each file is named after the report it computes and reads the landed tables
as views of the same names.  Tests run it beside the Spark operator and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
