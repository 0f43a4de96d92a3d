"""Field splitting with the semantics of the JVM's ``String.split``.

Raw records are delimited text.  Splitting keeps leading and inner empty
fields but drops empty fields at the end; an empty line is one empty field and
a line holding only delimiters has no fields.  Spark's ``split`` keeps
trailing empties, so the trailing delimiters are stripped first with a plain
character trim (no regular expression), and a single-character delimiter
takes the JVM's non-regex split path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REGEX_META = set("\\^$.|?*+()[]{}")


def regex_literal(text: str) -> str:
    """Escape ``text`` for use as a literal inside a Java regular expression."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in text)


def split_fields(col: Column | str, delimiter: str) -> Column:
    """Split on every ``delimiter`` (one character), dropping empty fields at the end."""
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be a single character")
    c = F.col(col) if isinstance(col, str) else col
    pattern = regex_literal(delimiter)
    stripped = F.rtrim(c, F.lit(delimiter))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern))
    )


def piece(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when it is absent."""
    return F.get(fields, index)


def with_split(df: DataFrame, col: str, delimiter: str, name: str = "_f") -> DataFrame:
    """Add column ``name`` holding the split fields of ``col``, computed once per row.

    Filters on the fields would otherwise be pushed below the projection
    with the whole split expression copied into each of them, splitting
    every line once per use.  Producing the column from a one-row generator
    (``inline``) keeps the split where it is; the filters stay above it.
    """
    return df.select(*df.columns,
                     F.inline(F.array(F.struct(split_fields(col, delimiter).alias(name)))))
