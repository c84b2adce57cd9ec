"""Column references by exact name.

Headers of external files may hold names with dots, spaces or backticks; ``F.col("a.b")`` would read
such a name as a field path, so generic operators quote every name they did not write themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """The column called exactly ``name``."""
    return F.col("`" + name.replace("`", "``") + "`")
