"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import math
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyripple.llm.page_tree import PageTree
from skyripple.llm.queries import page_main_texts
from skyripple.llm.style_tree import (
    extract_main_text,
    parse_pages,
    build_site_style_trees,
)
from skyripple.llm.tables import SCHEMAS, read_table
from tests.builders import collect_column, collect_dicts, make_df
from tests.llm.builders import random_text, sorted_tuples, with_conflicting_columns

# Maps the HTML of a standalone page (no site) to its expected main text.
SINGLE_PAGE_CASES = {
    "<p>a &amp; b&#33; &lt;p&gt;\n\t c<br>d<p><b>e</b>f": "a & b! <p> c d\n\nef",
    "<title>t</title><style>p{}</style><script>x='</p>'</script>a<!-- b -->c": "ac",
    "<header>h</header><nav>n</nav><article><header><h1>T</h1></header><p>x</p>"
    "<div class='share-bar'>s</div><p>x</p></article><aside>a</aside>": "T\n\nx\n\nx",
    f"<main>x</main><div id=readerComments><article>{random_text(1, 500)}</article></div>": "x",
    f"<article>x</article><div>{random_text(2, 500)}</div><form><label>q</label></form>": "x",
    "<form><div class=has-sidebar><h1>Title</h1><p>Body<div class=sidebar>s</div>": "Title\n\nBody",
    "<body class=menu-open><div class=left-sidebar><article class=tag-cookies>Recipe": "Recipe",
    "<div class=x><h1>T</h1><p>The whole story</div><div class=y>A reply": "T\n\nThe whole story",
    "<div class=x><h1>T</h1></div><div class=y>The whole story": "T\n\nThe whole story",
    "<section>The longer part</section><section>End</section><div>Tip": "The longer part\n\nEnd",
    "<p>In<p class=x>a very long paragraph": "In\n\na very long paragraph",
    "<main><article><div>The whole story</div>End</article><div>Reply": "The whole story\n\nEnd",
    "<article><h2 id=related-work>Related work</h2>x<p id=related>More": "Related work\n\nx",
    "<article><h2><span id=Navigation>At sea</span></h2>x<h3 class=share>Tell": "At sea\n\nx",
    "<pre>x = 1 <span class=comment># why</span></pre>": "x = 1 # why",
    "<p class=ad>buy<p>one<span hidden>no</span> two<ul><li>i<li>j</ul>": "one two\n\ni\n\nj",
    "<div><a href=/>Home</a> <a>Blog</a></div><div>See <a>this</a> page</div>": "See this page",
    "<nav>only furniture</nav><footer>here</footer>": "",
    "</div>a <![x b> < c": "a < c",
    "<div>" * 5000 + "deep": "deep",
    "": "",
    **{
        f"<div>Skip</div><{opening_tag}><h2>Title</h2><p>The whole story<div class=sidebar>s": (
            "Title\n\nThe whole story"
        )
        for opening_tag in (
            "article class='post comments-open'",
            "main class='main-content sidebar-right'",
            "div class=content-sidebar-wrap",
            "form",
        )
    },
    "<article>a<section id=social-impact>b</section><table class=market-share>c": "a\n\nb\n\nc",
    "<p>At <span class=share-price>41 dollars</span> on Friday": "At 41 dollars on Friday",
    "<article><h1 class=entry-title><a>T</a></h1>x<ul><li><a>Source</a>": "T\n\nx\n\nSource",
    "<ul><li><a>Home</a></ul><div>The story<ul><li><a>Source</a>": "The story\n\nSource",
    f"<article>x<div id=disqus_thread><h3>Replies</h3>{random_text(3, 500)}": "x",
    f"<div><h2>T</h2>x</div><div id=comments><h2>Replies</h2>{random_text(4, 500)}": "T\n\nx",
    "<article><div class=entry-header><h1>T</h1></div>x<div class=entry-footer>f": "T\n\nx",
    "<div class=a>one</div><div class=b>two</div>": "one",
}


def make_pages_df(spark, url_html_pairs):
    rows = [
        {"page_id": n, "url": url, "html": page}
        for n, (url, page) in enumerate(url_html_pairs)
    ]
    return make_df(spark, SCHEMAS["pages"], rows)


def unmarked_page(n):
    """Return a page with no semantic markup and its expected article text."""
    blocks = [random_text(f"{n}/{k}", 12) for k in range(1 + n % 3)] + [
        "A line of every article."
    ]
    article = "".join(f"<p>{block}</p>" for block in blocks)
    page = (
        f"<div class=a>{random_text('top', 300)}</div><div class=b><div class=c>{article}"
        f"<div class=d>Tell a friend</div></div><div class=e>{random_text(n % 2, 40)}</div></div>"
    )
    return page, "\n\n".join(blocks)


def test_pages_without_site_fall_back_to_markup_heuristics(spark):
    pages_df = make_pages_df(
        spark, [(None, page) for page in [*SINGLE_PAGE_CASES, None]]
    )
    texts = collect_column(
        extract_main_text(with_conflicting_columns(pages_df)), "text", "page_id"
    )
    assert texts == [*SINGLE_PAGE_CASES.values(), ""]


@pytest.mark.parametrize("broadcast", [True, False])
def test_entropy_identifies_article_without_semantic_markup(
    spark, oversized, broadcast
):
    if not broadcast:
        oversized(1000)
    pages, articles = zip(*map(unmarked_page, range(30)))
    site_pages = [
        (f"http://{'AB'[n % 2]}@News.test:80/{n}", page) for n, page in enumerate(pages)
    ]
    # The same text at the same DOM path is not boilerplate on a different host.
    other_site_pages = [
        ("https://other.test/", f"<div class=a>{random_text('top', 300)}</div>")
    ]
    texts = collect_column(
        extract_main_text(make_pages_df(spark, site_pages + other_site_pages)),
        "text",
        "page_id",
    )
    assert texts == [*articles, random_text("top", 300)]


def misleading_page(n):
    """Return a page and its main text, in one of three layouts with misleading or opaque names."""
    title = random_text(f"title {n}", 4)
    body = random_text(f"story {n}", 30)
    article = f"<h2>{title}</h2><p>{body}</p>"
    boilerplate = f"<h2>About</h2>{random_text('about', 200)}"
    layouts = [
        f"<div class=content>{boilerplate}</div><div class=sidebar>{article}</div>",
        f"<section>{article}</section><div>{boilerplate}</div><div class=ad>{random_text(n, 9)}</div>",
        f"<div id=a>{article}</div><div class=comments><h3>Replies</h3>{random_text(-n, 90)}</div>",
    ]
    return layouts[n % 3], f"{title}\n\n{body}"


def reference_style_tree(pages):
    """Yield (page count, presentation entropy, content entropy) per node of an in-memory tree."""
    styles_by_path = defaultdict(Counter)
    texts_by_path = defaultdict(Counter)
    for page in map(PageTree, pages):
        paths = []
        for node in page.elements:
            paths.append(
                (paths[node.parent], node.label, node.ordinal) if paths else ()
            )
            styles_by_path[paths[-1]][tuple(node.style)] += 1
        for block in page.blocks:
            texts_by_path[paths[block.element]][block.text] += 1
    for path, style_counts in styles_by_path.items():
        n, sizes = style_counts.total(), {
            text: len(text) * c for text, c in texts_by_path[path].items()
        }
        redundancy = sum(
            size * math.log(texts_by_path[path][text], n + 4)
            for text, size in sizes.items()
        )
        presentation = -sum(c / n * math.log(c / n, n) for c in style_counts.values())
        yield n, round(presentation, 9), round(
            1 - redundancy / max(sum(sizes.values()), 1), 9
        )


def test_style_tree_overrides_class_names_and_matches_reference(spark):
    pages, articles = zip(*map(misleading_page, range(90)))
    pages_df = make_pages_df(spark, [("//news.test", page) for page in pages])
    assert collect_column(extract_main_text(pages_df), "text", "page_id") == list(
        articles
    )
    nodes = sorted_tuples(
        build_site_style_trees(parse_pages(pages_df)),
        "pages",
        "presentation",
        "content",
    )
    assert sorted(tuple(round(x, 9) for x in node) for node in nodes) == sorted(
        reference_style_tree(pages)
    )


def test_importance_is_entropy_with_page_count_as_log_base(spark):
    bodies = [
        f"<{tag}>same</{tag}>own{n}" for n, tag in enumerate(["p", "p", "h2", "h2"])
    ]
    pages_df = make_pages_df(spark, [("//a.test", body) for body in bodies * 2])
    (root,) = collect_dicts(build_site_style_trees(parse_pages(pages_df)))
    assert (root["pages"], root["presentation"]) == (4, pytest.approx(0.5))
    # Half of the text appears on all four pages, and smoothing adds a pseudocount of four pages.
    assert root["content"] == pytest.approx(1 - math.log(4, 8) / 2)


def test_preserves_article_for_near_duplicate_and_duplicate_pages(spark):
    text = random_text("long", 50_000)
    page = {
        "page_id": None,
        "url": "http://a.test/",
        "html": f"<div>{text}<ul><li>item</div>",
    }
    duplicates = [
        page | {"html": f"<nav>{n % 6}</nav>{page['html']}"} for n in range(12)
    ]
    distinct_pages = [
        page | {"page_id": n, "html": f"<div>{random_text(n, 60_000)}</div>"}
        for n in range(3)
    ]
    extracted_df = extract_main_text(
        make_df(spark, SCHEMAS["pages"], duplicates + distinct_pages)
    )
    assert (
        sorted_tuples(extracted_df.where("page_id IS NULL"), "text")
        == [(f"{text}\n\nitem",)] * 12
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div id=ad> </div> <li> <svg> <![ <!-- &# 9 x".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    page = PageTree(" ".join(fragments))
    assert all(
        block.text and block.element < len(page.elements) for block in page.blocks
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    expected = map(
        extract_article,
        collect_column(read_table(spark, data_dir, "pages"), "html", "page_id"),
    )
    actual = collect_dicts(page_main_texts(spark, data_dir), "page_id")
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (t, len(t)) for t in expected
    ]
