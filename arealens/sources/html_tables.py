"""HTML tables of stored pages as rows of cleaned cell texts.

Parsing stays inside the JVM: comments and scripts are cut out with regular
expressions, then tables, rows and cells are pulled out with
``regexp_extract_all`` and shaped with higher-order array functions.  Each page
is handled within its own row, so no step shuffles.  Flat tables are supported;
nested tables are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.functions.text import TAG_REST, clean_cell_text

# Whichever of the two opens first hides the other.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
_TABLE = r"(?is)<table\b" + TAG_REST + r">(.*?)(?:</table\s*>|\z)"
_ROW = r"(?is)<tr\b" + TAG_REST + r">(.*?)(?=<tr\b|</tr\s*>|\z)"
_CELL = r"(?is)<t[dh]\b(" + TAG_REST + r")>(.*?)(?=<t[dh]\b|</t[dh]\s*>|</tr\s*>|\z)"
# A number attribute of a tag, looked for outside the quoted values of the others.
_NUMBER = r"""(?i)^(?:[^"'\s]++|\s|"[^"]*+"|'[^']*+')*?(?<=[\s"'])%s\s*=\s*["']?\s*([0-9]+)"""
# Larger spans are taken for this one, so that a slip of the pen can't fill the memory.
MAX_SPAN = 65534


def _number(attributes: Column, name: str) -> Column:
    digits = F.regexp_extract(attributes, _NUMBER % name, 1)
    return F.when(digits != "", F.least(F.coalesce(digits.try_cast("int"), F.lit(MAX_SPAN)), F.lit(MAX_SPAN)))


def _cells(row_html: Column) -> Column:
    attrs = F.regexp_extract_all(row_html, F.lit(_CELL), 1)
    texts = F.regexp_extract_all(row_html, F.lit(_CELL), 2)

    def spanned(text: Column, attr: Column) -> Column:
        span = F.coalesce(_number(attr, "colspan"), F.lit(1))
        return F.array_repeat(clean_cell_text(text), F.greatest(span, F.lit(1)))

    return F.flatten(F.zip_with(texts, attrs, spanned))


def _open_cells(row_html: Column) -> Column:
    """Cells of a row as ``struct(text, left)``, each as often as it is wide; ``left`` counts the rows it covers."""
    attrs = F.regexp_extract_all(row_html, F.lit(_CELL), 1)
    texts = F.regexp_extract_all(row_html, F.lit(_CELL), 2)

    def spanned(text: Column, attr: Column) -> Column:
        wide = F.greatest(F.coalesce(_number(attr, "colspan"), F.lit(1)), F.lit(1))
        rows = F.coalesce(_number(attr, "rowspan"), F.lit(1))
        left = F.when(rows == 0, MAX_SPAN).otherwise(rows)  # 0: down to the end of the table
        return F.array_repeat(F.struct(clean_cell_text(text).alias("text"), left.alias("left")), wide)

    return F.flatten(F.zip_with(texts, attrs, spanned))


def filled_rows(row_htmls: Column) -> Column:
    """Rows of a table with the text of every merged cell in each place that the cell covers.

    Goes down the rows and carries the cells that are still open. They keep their
    columns, and a row's own cells take the free ones from the left. Where a row has no cell left for a
    free place before an open one, the place is empty. Cells end with the table.
    """
    cell = "struct<text:string,left:int>"
    start = F.struct(F.array().cast("array<array<string>>").alias("lines"), F.array().cast(f"array<{cell}>").alias("open"))

    def fill(state: Column, new: Column) -> Column:
        above = state["open"]
        is_open = lambda at: F.get(above, at)["left"] > 0
        taken = F.filter(F.transform(above, lambda _, at: at), is_open)
        own = lambda at: F.get(new, at - F.size(F.filter(taken, lambda t: t < at)))
        empty = F.struct(F.lit("").alias("text"), F.lit(1).alias("left"))
        under = F.transform(above, lambda cell, at: F.when(cell["left"] > 0, cell).otherwise(F.coalesce(own(at), empty)))
        used = F.size(above) - F.size(taken)
        rest = F.filter(new, lambda _, at: at >= used)
        return F.struct(state["lines"].alias("lines"), F.concat(under, rest).alias("open"))

    def close(state: Column) -> Column:
        line = state["open"]
        last = F.coalesce(F.array_max(F.transform(line, lambda cell, at: F.when(cell["left"] > 1, at + 1))), F.lit(0))
        below = F.transform(F.slice(line, F.lit(1), last), lambda cell: F.struct(cell["text"].alias("text"), (cell["left"] - 1).alias("left")))
        lines = F.concat(state["lines"], F.array(F.transform(line, lambda cell: cell["text"])))
        return F.struct(lines.alias("lines"), below.alias("open"))

    # Two steps for each row, so that the filled row is worked out once and then read several times.
    steps = F.flatten(F.transform(row_htmls, lambda row: F.array(_open_cells(row), F.lit(None).cast(f"array<{cell}>"))))
    return F.aggregate(steps, start, lambda state, new: F.when(new.isNull(), close(state)).otherwise(fill(state, new)), lambda state: state["lines"])


def visible_html(html: Column) -> Column:
    """Page text with HTML comments and ``<script>`` elements removed."""
    return F.regexp_replace(html, _HIDDEN, "")


def table_rows(html: Column, table_index: int) -> Column:
    """Rows (arrays of cell texts) of one table of a page, by 0-based position; null if absent.

    Only that table's rows and cells are parsed.
    """
    table = F.get(F.regexp_extract_all(visible_html(html), F.lit(_TABLE), 1), table_index)
    return F.transform(F.regexp_extract_all(table, F.lit(_ROW), 1), _cells)


def page_tables(html: Column, merged: bool = False) -> Column:
    """All tables of a page as ``array<array<array<string>>>``: tables, rows, cells.

    With ``merged``, cells that span several rows stand in each of them (see ``filled_rows``).
    """
    tables = F.regexp_extract_all(visible_html(html), F.lit(_TABLE), 1)
    rows = lambda t: F.regexp_extract_all(t, F.lit(_ROW), 1)
    return F.transform(tables, lambda t: filled_rows(rows(t)) if merged else F.transform(rows(t), _cells))


def extract_html_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", merged: bool = False) -> DataFrame:
    """One row per table row: ``page_id, table_idx, row_idx, cells``.

    Tables and rows are numbered from 0 in document order, header rows included.
    A cell with ``colspan=n`` appears n times. With ``merged``, one with ``rowspan=n`` also
    appears in the n - 1 rows below, and every text stands in its column.
    """
    tables = pages.select(F.col(id_col).alias("page_id"), page_tables(F.col(html_col), merged).alias("tables"))
    rows = tables.select("page_id", F.posexplode("tables").alias("table_idx", "rows"))
    return rows.select(
        "page_id",
        "table_idx",
        F.posexplode("rows").alias("row_idx", "cells"),
    ).select(
        "page_id",
        F.col("table_idx").cast("int"),
        F.col("row_idx").cast("int"),
        "cells",
    )
