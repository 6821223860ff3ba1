"""Tokenizing with the semantics of Java's ``String.split(" ")``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_space_split(line: Column) -> Column:
    """Split on single spaces, keeping empty tokens but dropping trailing ones.

    ``"a  b  "`` gives ``a, "", b``; ``" a"`` gives ``"", a``; an empty line
    gives one empty token and a line of only spaces gives none.  Tabs,
    carriage returns, case and punctuation stay inside tokens.
    """
    stripped = F.regexp_replace(line, " +\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )
