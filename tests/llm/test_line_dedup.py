from collections import Counter
from urllib.parse import urlparse

from demandcycles.llm import queries
from demandcycles.llm.line_dedup import (
    MAX_RATIO,
    MIN_PAGES,
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from demandcycles.llm.text import WHITE_SPACE
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    in_order,
    make_edge_case_documents,
)
from tests.support import get_data_dir, collect_sorted_rows


def reference_line_dedup(pages, max_ratio, min_pages):
    """Drop per-site boilerplate lines from ``(id, text, site)`` rows, yielding ``(id, text, n_dropped_lines)``."""
    distinct_pages = {(site, text) for _, text, site in pages}
    page_counts = Counter(site for site, _ in distinct_pages)
    line_counts = Counter(
        (site, line)
        for site, text in distinct_pages
        for line in {line.strip(WHITE_SPACE) for line in (text or "").split("\n")}
    )
    boilerplate = {
        (site, line)
        for (site, line), n in line_counts.items()
        if line and n >= min_pages and n / page_counts[site] > max_ratio
    }
    for page_id, text, site in pages:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (site, line.strip(WHITE_SPACE)) not in boilerplate
        ]
        yield page_id, text and "\n".join(content_lines), len(lines) - len(
            content_lines
        )


def test_drops_line_only_from_sites_where_it_exceeds_threshold(spark):
    small_site_texts = [
        "menu\nhalf\n\nfirst",
        " menu\t\nhalf\n\nsecond\nmenu",
        "menu",
        "fourth\nfourth\nfourth",
    ]
    large_site_texts = [f"menu\nown {i}" for i in range(3)] + [None, "", "x", "y"]
    rows = [(i, text, "en", "small") for i, text in enumerate(small_site_texts)]
    rows += [(10 + i, text, "en", "large") for i, text in enumerate(large_site_texts)]
    rows += [(20 + i, "a copy\nof a page", "en", "large") for i in range(30)]
    result_df = drop_boilerplate(documents(spark, rows), max_ratio=0.5, min_pages=2)
    assert_preserves_columns(result_df, "n_lines", "n_dropped_lines")
    actual = collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "n_dropped_lines"
    )
    assert actual[:4] == [
        (0, "half\n\nfirst", 4, 1),
        (1, "half\n\nsecond", 5, 2),
        (2, "", 1, 1),
        (3, small_site_texts[3], 3, 0),
    ]
    assert [row[:2] for row in actual[4:]] == [row[:2] for row in rows[4:]]


def test_edge_case_rows_and_long_pages_match_reference(spark):
    shared_text = "\n".join(map(str, range(20_000)))
    rows = make_edge_case_documents() + [
        (page_id, f"{shared_text}\nend {page_id}", None, None)
        for page_id in (None, 1, 1, 2)
    ]
    actual = collect_sorted_rows(
        drop_boilerplate(documents(spark, rows)), "doc_id", "text", "n_dropped_lines"
    )
    assert actual == in_order(
        reference_line_dedup([(*row[:2], row[3]) for row in rows], MAX_RATIO, MIN_PAGES)
    )
    assert actual.count((1, "end 1", 20_000)) == 2


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(documents(spark, [])).isEmpty()


def test_extracts_host_and_visible_text(spark):
    # The URLs and HTML are synthetic test data.
    pages = [
        (
            "HTTPS://me@WWW.Example.org:81/a@b",
            '<title>t</title><script>"</p>"</script><P>a <b>b</b><br>1 < 2 &amp;lt;',
        ),
        ("//[::1]/x", "<!-- <p>x --><li> &copy; y </li><style>never closed"),
        ("no address", ""),
        (None, None),
    ]
    result_df = spark.createDataFrame(pages, "url string, html string").select(
        extract_host("url"), extract_visible_text("html")
    )
    assert collect_sorted_rows(result_df) == [
        (None, None),
        (None, ""),
        ("[::1]", "© y"),
        ("www.example.org", "a b\n1 < 2 &lt;"),
    ]


def test_per_host_boilerplate_removal_matches_reference_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    pages = collect_sorted_rows(
        queries.read_table(spark, data_dir, "pages").select(
            "page_id", extract_visible_text("html"), "url"
        )
    )
    expected = reference_line_dedup(
        [(page_id, text, urlparse(url).hostname) for page_id, text, url in pages],
        MAX_RATIO,
        MIN_PAGES,
    )
    actual = collect_sorted_rows(
        queries.pages_without_boilerplate(spark, data_dir),
        "page_id",
        "text",
        "n_dropped_lines",
    )
    assert actual == in_order(expected) and any(n_dropped for _, _, n_dropped in actual)
