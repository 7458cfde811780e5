"""Column helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters: space and \x09-\x0D.
SPACE = " \t\n\x0b\f\r"
SPACES = r"[ \t-\r]+"


def column(df: DataFrame, name: str) -> Column:
    """The column of ``df`` with exactly this name, dots and all."""
    return df["`" + name.replace("`", "``") + "`"]


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct named ``row``, so that no name can clash with working columns."""
    return F.struct(*[column(df, c).alias(c) for c in df.columns]).alias("row")


def unpacked(columns: list[str], results: dict[str, Column]) -> list[Column]:
    """The columns of ``row`` again, with ``results`` added; a result replaces a column of its name."""
    taken = {name.lower() for name in results}
    return [*(F.col("row").getField(c).alias(c) for c in columns if c.lower() not in taken),
            *(value.alias(name) for name, value in results.items())]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is much faster and does just that to pure ASCII text."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text between ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    The optimizer may copy the expression of a named column into each of its uses,
    also into lambdas that run for every element of an array.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
