import time

import pytest

from edupanel.llm import pages

# A made-up page; the tests change its body and article tags.
PAGE = (
    "<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></nav>"
    "<div class='ad'>Buy {0} now.</div><article><h1>Head {0}</h1><p>Body &amp; <b>soul</b> of page {0}, at some length.</p>"
    "<p>More text {0} follows here, and goes on for a while.</p></article><div class='comments'><p>Nice page {0}, said a reader.</p></div>"
    "<div class='sidebar'><p>Read this {0} too.</p></div><footer>&copy; us</footer></body></html>"
)
TEXT = "Head {0}\nBody & soul of page {0}, at some length.\nMore text {0} follows here, and goes on for a while."


@pytest.fixture(scope="module")
def model(spark):
    return pages.fit(spark.createDataFrame([(i, PAGE.format(i)) for i in range(80)], "page_id long, html string"))


@pytest.mark.parametrize(
    "old,new",
    [
        ("<p>", "<p>"),
        ("<body>", "<body class='has-sidebar'>"),
        ("<article>", "<article class='post related'>"),
        ("</h1>", "</h1><svg/>"),
        ("</h1>", "</h1><svg viewBox='0 0 1 1'>"),
        ("<article>", "<div class='content-sidebar-wrap'><article>"),
        ("<body>", '<body data-x=5" title="a > b">'),
    ],
)
def test_names_around_the_text_lose_nothing(model, old, new):
    assert [model.main_text(PAGE.format(i).replace(old, new)) for i in (3, 90)] == [TEXT.format(i) for i in (3, 90)]


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<!x ", "<p class='", "</div>", "<li>x", "<svg>", '<b title="'])
def test_a_broken_megabyte_takes_seconds(model, piece):
    start = time.perf_counter()
    model.main_text(piece * ((1 << 20) // len(piece)))
    assert time.perf_counter() - start < 20
