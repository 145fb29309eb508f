"""Per-site boilerplate line removal, using only native DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.llm.text import (
    ROW_STRUCT_COLUMN,
    WHITE_SPACE,
    null_safe_hash,
    evaluate_once,
    unwrap_rows,
    wrap_rows,
)
from demandcycles.runtime import broadcast_if_small, materialize

MAX_RATIO = 0.02
MIN_PAGES = 3

# Patterns for non-rendered HTML, line-breaking elements, and all remaining tags.
HIDDEN_HTML_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title)\b.*?(?:</\1\s*>|\z))"
)
LINE_BREAK_PATTERN = (
    r"(?i)</?(?:p|br|hr|div|h[1-6]|li|ul|ol|dd|dt|tr|table|pre|blockquote"
    r"|nav|main|aside|article|section|header|footer)\b[^<>]*+>"
)
HTML_TAG_PATTERN = r"<[/!?a-zA-Z][^<>]*+>"
# Common HTML entities. The ampersand must come last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def drop_boilerplate(
    pages: DataFrame,
    site: str = "source",
    id_column: str = "doc_id",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` and ``n_dropped_lines``, keeping every row.

    A line is boilerplate if it appears on at least ``min_pages`` of a site's pages and on strictly more
    than ``max_ratio`` of them. Lines are split on ``\\n`` and trimmed before comparison. Blank lines are
    always kept. Each line counts once per page, and pages with identical text within a site (including
    duplicate rows) count as one, so duplicating a page does not turn its content into boilerplate.

    Pages with null or empty text are counted and returned unchanged. Pages with a null site are grouped
    together. A page containing only boilerplate is kept with empty text. IDs may be null or duplicated,
    and long pages are never truncated. Empty input returns no rows. Other columns pass through
    unchanged unless their names collide with the two added columns.

    Counting uses line hashes with map-side aggregation, so large sites and frequent lines do not cause
    skew. Page text is joined only to the positions of the lines to drop.
    """
    pages = wrap_rows(
        pages,
        page=null_safe_hash(id_column, site, "text"),
        site=null_safe_hash(site),
        text=F.col("text"),
    )
    hashed = pages.select(
        "page",
        "site",
        null_safe_hash("text").alias("content"),
        F.transform(_split_lines("text"), _hash_line).alias("lines"),
    )
    hashed = materialize(hashed)
    lines = hashed.select(
        "page", "site", "content", F.posexplode("lines").alias("position", "line")
    ).dropna()

    site_totals = hashed.groupBy("site").agg(
        F.count_distinct("content").alias("site_pages")
    )
    boilerplate = (
        lines.groupBy("site", "line")
        .agg(F.count_distinct("content").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
        .join(broadcast_if_small(site_totals), "site")
        .filter(F.col("line_pages") / F.col("site_pages") > max_ratio)
    )
    dropped_positions = (
        lines.join(
            broadcast_if_small(boilerplate.select("site", "line")),
            ["site", "line"],
            "left_semi",
        )
        .groupBy("page")
        .agg(F.collect_set("position").alias("dropped"))
    )

    def remove_dropped_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    text = F.col(f"{ROW_STRUCT_COLUMN}.text")
    return unwrap_rows(
        pages.select(ROW_STRUCT_COLUMN, "page").join(
            broadcast_if_small(dropped_positions), "page", "left"
        ),
        text=F.when(F.col("dropped").isNull(), text).otherwise(
            evaluate_once(_split_lines(text), remove_dropped_lines)
        ),
        n_lines=F.coalesce(F.array_size(_split_lines(text)), F.lit(0)).cast("long"),
        n_dropped_lines=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, without user info or port, or null if there is no host."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Extract visible text from HTML, with one line per paragraph, heading or list item and no blank lines."""
    text = F.regexp_replace(
        F.regexp_replace(
            F.regexp_replace(html, HIDDEN_HTML_PATTERN, ""), LINE_BREAK_PATTERN, "\n"
        ),
        HTML_TAG_PATTERN,
        "",
    )
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.btrim(_decode_html_entities(line), F.lit(WHITE_SPACE)),
    )
    return F.array_join(F.array_remove(lines, ""), "\n")


def _decode_html_entities(line: Column) -> Column:
    decoded = line
    for entity, character in HTML_ENTITIES.items():
        decoded = F.replace(decoded, F.lit(entity), F.lit(character))
    return F.when(line.contains("&"), decoded).otherwise(line)


def _split_lines(text: Column | str) -> Column:
    return F.split(F.nullif(text, F.lit("")), "\n")


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))
