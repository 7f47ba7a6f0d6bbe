"""Fixed-point money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column | str, precision: int = 10) -> Column:
    """Round a double to cents as ``decimal(precision, 2)``, half up.

    NULL stays NULL. A value that does not fit fails the job instead of
    silently becoming NULL, whatever the session's ANSI setting.
    """
    c = F.col(c) if isinstance(c, str) else c
    target = f"decimal({precision},2)"
    limit = "9" * (precision - 2) + ".99"
    return F.when(c.isNull(), F.lit(None).cast(target)).otherwise(
        F.coalesce(
            c.try_cast(target),
            F.raise_error(F.concat(F.lit(f"amount beyond {limit} does not fit {target}: "), c.cast("string"))).cast(
                target
            ),
        )
    )
