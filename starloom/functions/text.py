"""Text comparison and cleaning.

The warehouse compares text ignoring case, accents and trailing spaces, while
leading spaces still count.  Spark's ``UNICODE_CI_AI_RTRIM`` collation has
exactly that equality.  Collated grouping keys plan as sort-based aggregation,
so large inputs are reduced to their distinct spellings first and mapped to a
binary *shown* spelling (the smallest in code-point order); big facts then
group on that plain string with hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEXT_COLLATION = "UNICODE_CI_AI_RTRIM"

# Placeholders the cleaning steps put in place of missing names.
PERSON_PLACEHOLDER = "Sin Nombre"
PRODUCT_PLACEHOLDER = "Producto Desconocido"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c) -> Column:
    """Comparison key: equal when equal ignoring case, accents and trailing spaces."""
    return F.collate(_col(c), TEXT_COLLATION)


def text_equal(a, b) -> Column:
    return text_key(a) == text_key(b)


def text_equal_null_safe(a, b) -> Column:
    return text_key(a).eqNullSafe(text_key(b))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; inner spaces and case stay."""
    return F.trim(_col(c))


def fill_null(c, placeholder: str) -> Column:
    """NULL becomes ``placeholder``; empty strings stay as they are."""
    return F.coalesce(_col(c), F.lit(placeholder))


def code_points(c) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def spelling_map(df: DataFrame, col: str) -> DataFrame:
    """Map every distinct non-NULL spelling of ``col`` to its shown spelling.

    Returns ``(spelling, shown)``: ``shown`` is the smallest spelling in
    code-point order among those equal to it ignoring case, accents and
    trailing spaces.  The table is as large as the number of distinct
    spellings, not the number of rows.
    """
    distinct = df.select(F.col(col).alias("spelling")).where(F.col("spelling").isNotNull()).distinct()
    w = Window.partitionBy(text_key("spelling"))
    return distinct.select("spelling", F.min("spelling").over(w).alias("shown"))


def with_shown_spelling(df: DataFrame, col: str, out: str | None = None,
                        mapping: DataFrame | None = None) -> DataFrame:
    """Add ``out`` (default: replace ``col``) holding the shown spelling of ``col``."""
    out = out or col
    mapping = mapping if mapping is not None else spelling_map(df, col)
    m = mapping.withColumnRenamed("spelling", "__spelling").withColumnRenamed("shown", "__shown")
    joined = df.join(m, df[col] == m["__spelling"], "left").drop("__spelling")
    if out == col:
        return joined.withColumn(col, F.col("__shown")).drop("__shown")
    return joined.withColumnRenamed("__shown", out)
