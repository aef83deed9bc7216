"""Contact strings: email, messaging link or web address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contact_kind(c: str | Column) -> Column:
    """``email`` if it contains @; else ``whatsapp`` for wa.me or whatsapp.com links or a leading +;
    else ``url``. Tested on the text as given."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.contains("@"), "email")
        .when(col.contains("wa.me") | col.contains("whatsapp.com") | col.startswith("+"), "whatsapp")
        .otherwise("url")
    )


def is_blank(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.trim(col) == "")
