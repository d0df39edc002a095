"""Article extraction on layouts whose outer elements look like parts beside the article."""
# All pages here are made up for the tests.

import time

import pytest

from paceboard.llm import html_wrappers

TEXT = "<h1>Title</h1><p>The story goes on for a while, with many words in it.</p>"
READ = "Title\nThe story goes on for a while, with many words in it."
BESIDE = "<div class='related'><article>Teaser</article></div><div class='sidebar'>Links</div><form>Name</form><nav>Menu</nav>"


def articles(spark, pages, host="a.example"):
    rows = [(i, f"http://{host or i}/{i}", page, "x") for i, page in enumerate(pages)]
    found = html_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, slots string"))
    return [r.text for r in sorted(found.collect())]


LAYOUTS = [f"<body><div class='content-sidebar-wrap'><article>{TEXT}</article></div>{BESIDE}</body>", f"<body><div id='page' class='has-ads'><article>{TEXT}</article>{BESIDE}</div></body>",
           f"<body><div class='layout with-sidebar'>{TEXT}</div><nav>Menu</nav></body>", f"<body><article><section class='social-science'>{TEXT}</section></article>{BESIDE}</body>",
           f"<body><form action='/'><div>{TEXT}</div><nav>Menu</nav></form></body>"]


@pytest.mark.parametrize("host", ["a.example", None])
def test_layout_elements_that_hold_the_page_keep_its_text(spark, host):
    assert articles(spark, LAYOUTS, host) == [READ] * len(LAYOUTS)


def test_long_comments_stay_out(spark):
    comments = "<div class='comments'>" + "<article class='comment'><p>I have a lot to say about this story.</p></article>" * 9 + "</div>"
    assert articles(spark, [f"<body><article>{TEXT}{comments}</article></body>", f"<body><div>{TEXT}</div>{comments}</body>"], None) == [READ] * 2


def test_deep_and_long_pages(spark):
    deep = "<body>" + "<div>" * 10_000 + "deep" + "</div>" * 10_000 + "<p>after</p></body>"
    long = "<body><article>" + "<h2>a</h2><p>b</p>" * 4000 + "</article></body>"
    start = time.process_time()
    tree = html_wrappers.page_tree(long)
    html_wrappers.merge(tree, html_wrappers.page_tree(long.replace("<p>b</p>", "<p>b</p><ul><li>c</ul>", 50)))
    assert time.process_time() - start < 3
    assert articles(spark, [deep, long, None, ""], None) == ["deep\nafter", "\n".join(["a", "b"] * 4000), "", ""]


def test_neighbours_that_repeat_together_become_a_group():
    names = lambda text: [[name, False, False, True, []] for name in text.split()]
    groups = html_wrappers.repeated_groups(names("h1 h2 p h2 p p ul h2 p ul h2 p footer"))
    assert [(name, repeated) for name, _, repeated, _, _ in groups] == [("h1", False), ("h2", True), ("p", True), ("ul", True), ("h2", False), ("p", False), ("footer", False)]


def test_an_empty_table_gives_an_empty_result(spark):
    assert html_wrappers.extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
