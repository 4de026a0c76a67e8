"""Extraction of tables, div grids and embedded feeds from stored HTML pages.

Pages arrive as rows of a ``stat_pages`` table.  The structures these sites
use (a first ``<table>`` with a header, a ``divtable-mobile`` grid of
``div.tr``/``div.td``, one JSON record per line inside a ``<script>``) are
regular enough to be cut out with native regular expressions and
higher-order array functions, so extraction stays in the JVM next to the
scan and parallelises by page.  Cell text has inner tags removed, the common
entities decoded and surrounding white space trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportsframe.operators.windows import latest_rows

_TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
_THEAD = r"(?is)<thead\b[^>]*>(.*?)</thead>"
_TBODY = r"(?is)<tbody\b[^>]*>(.*?)</tbody>"
_TR = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"
_GRID = r'(?is)<div\b[^>]*class="[^"]*\bdivtable-mobile\b[^"]*"[^>]*>(.*)$'
_GRID_ROW = r'(?is)<div\b[^>]*class="[^"]*\btr\b[^"]*"[^>]*>'
_GRID_CELL = r'(?is)<div\b[^>]*class="[^"]*\btd\b[^"]*"[^>]*>(.*?)</div>'
_SCRIPT = r"(?is)<script\b[^>]*>(.*?)</script>"

# Entities decoded in cell text, as (entity, character); '&amp;' is decoded last.
_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
             ("&#39;", "'"), ("&#x27;", "'"), ("&apos;", "'"), ("&amp;", "&")]

FEED_SCHEMA = (
    "struct<logo:struct<href:string>, alt:string, position:string, status:string, "
    "description:string>"
)


def cell_text(raw: Column) -> Column:
    """Visible text of a cell: tags removed, entities decoded, white space trimmed."""
    t = F.regexp_replace(raw, r"(?s)<[^>]*>", "")
    for ent, ch in _ENTITIES:
        t = F.replace(t, F.lit(ent), F.lit(ch))
    return F.regexp_replace(t, r"(?U)^\s+|\s+$", "")


def _row_cells(row_html: Column) -> Column:
    return F.transform(F.regexp_extract_all(row_html, F.lit(_CELL), 1), cell_text)


def latest_fetch(pages: DataFrame) -> DataFrame:
    """One page per url: the latest ``fetched_at``, ties to the greatest ``page_id``."""
    return latest_rows(pages, ["url"], [F.col("fetched_at"), F.col("page_id")])


def of_latest_fetch(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Of rows extracted from ``pages``, those of each url's latest fetch.

    The choice reads only urls, times and ids, and is joined to the extracted
    rows, so whole pages are parsed where they lie and never shuffled.  The
    join is an inner one because a semi join would be moved below the parsing.
    """
    latest = latest_fetch(pages.select("url", "fetched_at", "page_id")).select("page_id").distinct()
    return rows.join(latest, "page_id")


def table_rows(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Body rows of each page's first table: (page_id, row_no, header_rows, cells, *carry).

    ``header_rows`` holds every header row's cells (group rows first);
    ``row_no`` counts body rows from 1.  Pages without a table give no rows.
    """
    table = F.regexp_extract(F.col("html"), _TABLE, 1)
    with_table = pages.select("page_id", *carry, table.alias("_t")).where(F.col("_t") != "")
    head = F.regexp_extract(F.col("_t"), _THEAD, 1)
    body = F.regexp_extract(F.col("_t"), _TBODY, 1)
    all_rows = F.regexp_extract_all(F.col("_t"), F.lit(_TR), 1)
    head_rows = F.when(head != "", F.regexp_extract_all(head, F.lit(_TR), 1)).otherwise(
        F.slice(all_rows, 1, 1)
    )
    body_rows = F.when(body != "", F.regexp_extract_all(body, F.lit(_TR), 1)).otherwise(
        F.slice(all_rows, 2, F.greatest(F.size(all_rows) - 1, F.lit(0)))
    )
    parts = with_table.select(
        "page_id", *carry,
        F.transform(head_rows, _row_cells).alias("header_rows"),
        body_rows.alias("_body"),
    )
    return parts.select(
        "page_id", *carry, "header_rows",
        F.posexplode("_body").alias("_pos", "_row"),
    ).select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("row_no"), *carry, "header_rows",
        _row_cells(F.col("_row")).alias("cells"),
    )


def extract_page_tables(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cells of the first table of each page, named by its last header row."""
    rows = table_rows(pages, carry)
    return rows.select(
        "page_id", "row_no", *carry,
        F.element_at("header_rows", -1).alias("headers"), "cells",
    )


def suffix_names(names: Column, ranges: Sequence[tuple[int, int, str]]) -> Column:
    """Suffix names by zero-based position ranges ``(lo, hi, suffix)``, inclusive.

    A name that would repeat an earlier one also gets ``_<position>``, so the
    result is unique.
    """
    def suffixed(name: Column, pos: Column) -> Column:
        out = name
        expr = None
        for lo, hi, suffix in ranges:
            cond = (pos >= lo) & (pos <= hi)
            expr = F.when(cond, F.concat(name, F.lit(f"_{suffix}"))) if expr is None else expr.when(
                cond, F.concat(name, F.lit(f"_{suffix}"))
            )
        return expr.otherwise(out) if expr is not None else out

    base = F.transform(names, lambda n, i: suffixed(n, i))
    return F.transform(
        base,
        lambda n, i: F.when(
            (i > 0) & (F.array_position(F.slice(base, 1, F.greatest(i, F.lit(1))), n) > 0),
            F.concat(n, F.lit("_"), i.cast("string")),
        ).otherwise(n),
    )


# Positional suffixes of two-level-header pages (zero-based, inclusive).
COACH_SUFFIXES = [(2, 5, "season"), (6, 9, "w_team"), (17, 19, "w_team"), (10, 13, "career"),
                  (20, 22, "career"), (14, 16, "playoffs")]
DOWNS_SUFFIXES = [(1, 5, "fds"), (6, 8, "tde"), (9, 11, "fde")]


def extract_grouped_table(
    pages: DataFrame, ranges_by_kind: dict[str, Sequence[tuple[int, int, str]]],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rows of two-level-header tables: the group row is skipped, the second names columns.

    A leading ``th`` of a body row is its first cell (the cell pattern takes
    ``th`` and ``td`` in page order).  Names are suffixed per kind.
    """
    rows = table_rows(pages, ["kind", *carry])
    names = F.element_at("header_rows", -1)
    expr = None
    for kind, ranges in ranges_by_kind.items():
        named = suffix_names(names, ranges)
        expr = F.when(F.col("kind") == kind, named) if expr is None else expr.when(
            F.col("kind") == kind, named
        )
    return rows.select(
        "page_id", "row_no", "kind", *carry,
        (expr.otherwise(names) if expr is not None else names).alias("names"), "cells",
    )


def cell_named(names: str | Column, cells: str | Column, name: str) -> Column:
    """The cell under column ``name``, or null when the page lacks it."""
    n = F.col(names) if isinstance(names, str) else names
    c = F.col(cells) if isinstance(cells, str) else cells
    pos = F.array_position(n, F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(c, pos))


def _inside_div(html: Column) -> Column:
    """The part of ``html``, which follows a div's start tag, that lies inside this div."""
    pieces = F.split(html, r"(?i)(?=</?div\b)")

    def step(acc: Column, piece: Column) -> Column:
        change = F.when(piece.rlike(r"(?i)^</div\b"), -1).when(piece.rlike(r"(?i)^<div\b"), 1).otherwise(0)
        open_divs = F.when(acc["open"] > 0, acc["open"] + change).otherwise(0)
        return F.struct(open_divs.alias("open"), (acc["n"] + (open_divs > 0).cast("int")).alias("n"))

    kept = F.aggregate(pieces, F.struct(F.lit(1).alias("open"), F.lit(0).alias("n")), step)
    return F.array_join(F.slice(pieces, F.lit(1), kept["n"]), "")


def extract_div_grid(
    pages: DataFrame, positions: Sequence[str] = ("QB", "RB", "WR", "TE"),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Player rows inside ``divtable-mobile`` grids: six-cell rows whose first cell names a position.

    Kept rows are numbered from 1 in page order.  Pages without the grid give no rows.
    """
    grid = F.regexp_extract(F.col("html"), _GRID, 1)
    pos_alt = "|".join(positions)
    base = pages.select("page_id", *carry, grid.alias("_g")).where(F.col("_g") != "")
    base = base.withColumn("_g", _inside_div(F.col("_g")))
    rows = base.select(
        "page_id", *carry,
        F.posexplode(F.filter(F.split(F.col("_g"), _GRID_ROW), lambda _, i: i > 0)).alias("_i", "_r"),
    )
    cells = rows.select(
        "page_id", *carry, "_i",
        F.transform(F.regexp_extract_all(F.col("_r"), F.lit(_GRID_CELL), 1), cell_text).alias("c"),
    )
    first = F.element_at("c", 1)
    pos = F.regexp_extract(first, rf"\(({pos_alt})\)", 1)
    kept = cells.where((F.size("c") >= 6) & (pos != ""))
    w = Window.partitionBy("page_id").orderBy("_i")
    return kept.select(
        "page_id", F.row_number().over(w).cast("int").alias("row_no"), *carry,
        F.regexp_replace(F.substring_index(first, "(", 1), r"(?U)^\s+|\s+$", "").alias(
            "player_name"),
        pos.alias("position"),
        F.element_at("c", 2).alias("injury"),
        F.element_at("c", 3).alias("wed"),
        F.element_at("c", 4).alias("thu"),
        F.element_at("c", 5).alias("fri"),
        F.element_at("c", 6).alias("game"),
    )


def extract_embedded_records(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """JSON feed records (one per line inside a script) as (page_id, rec_no, name, position, status, description)."""
    scripts = F.concat_ws("\n", F.regexp_extract_all(F.col("html"), F.lit(_SCRIPT), 1))
    lines = F.filter(
        F.transform(F.split(scripts, "\n"), lambda s: F.regexp_replace(
            F.regexp_replace(s, r"(?U)^\s+|\s+$", ""), r",$", "")),
        lambda s: s.startswith("{"),
    )
    recs = F.filter(
        F.transform(lines, lambda s: F.from_json(s, FEED_SCHEMA)),
        lambda r: r.isNotNull() & r["alt"].isNotNull(),
    )
    base = pages.select("page_id", *carry, recs.alias("_recs"))
    return base.select(
        "page_id", *carry, F.posexplode("_recs").alias("_i", "_rec")
    ).select(
        "page_id", (F.col("_i") + 1).cast("int").alias("rec_no"), *carry,
        F.col("_rec.alt").alias("player_name"),
        F.col("_rec.position").alias("position"),
        F.col("_rec.status").alias("status"),
        F.col("_rec.description").alias("description"),
    )


def page_structure_ok(kind: Column | str, html: Column | str) -> Column:
    """True when a page holds the structure its kind is parsed from."""
    k = F.col(kind) if isinstance(kind, str) else kind
    h = F.col(html) if isinstance(html, str) else html
    has_table = h.rlike(r"(?is)<table\b.*</table>")
    has_grid = h.rlike(r'(?is)<div\b[^>]*class="[^"]*\bdivtable-mobile\b')
    has_feed = h.rlike(r"(?is)<script\b[^>]*>.*\{.*\"alt\".*</script>")
    return (
        F.when(k.isin("kicker", "defense", "salary", "coach", "downs"), has_table)
        .when(k == "injury", has_grid)
        .when(k == "injury_live", has_feed)
        .otherwise(F.lit(False))
    )
