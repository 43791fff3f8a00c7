"""Row ids derived from a record's source position.

A random UUID per row turns a replayed micro-batch into duplicate rows and
gives two sinks of one stream different ids. Hashing the source position
(message id and line number) gives the same id every time the line is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derived_uuid(*cols) -> Column:
    """A name-based (version 3, MD5) UUID string of the given columns."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    h = F.md5(F.concat_ws("\u001f", *parts))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
