import html
import re

from equiframe.llm.page_text import extract_pages, page_main_texts
from equiframe.llm.shared import read_table

# Pages made up for these tests.
FRAME = ("<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Menu</a></nav>"
         "<div class='cookie-notice'>We use cookies</div><div class='post' id=x>%s</div><aside>More</aside>"
         "<section id='comments'><p>A reader's comment that is rather long, longer than the article even, and so on.</p>"
         "</section><form>Mail <input> <button>Go</button></form><footer>&copy; Site</footer></body></html>")


def texts(spark, pages):
    rows = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)],
                                 "page_id long, url string, html string, text string")
    return {r["page_id"]: r["text"] for r in extract_pages(rows).collect()}


def test_template_pages_and_odd_pages(spark):
    site = "https://www.example.org/a"
    article = "<h2>Head&nbsp;line</h2><p>One <b>bold</b>\n &amp; plain.<br>More<p>Two &lt;tags&gt;<script>var p='</p>';</script>"
    want = "Head line\nOne bold & plain. More\nTwo <tags>"
    pages = [(site, FRAME % article)] * 3 + [
        (site, FRAME % "<p>Short</p>"), (site, None), (site, ""), (None, "<p>no address"), ("not an address", "plain text"),
        (site, "<html><body><nav>only a menu</nav></body></html>"), (site, "a < b <3 <p class=\"x>unclosed"),
        (site, "<!-- never closed <p>hidden</p>"), ("http://other.example.net/", "<div><p>Ä&#228;</p>\t</div>")]
    got = texts(spark, pages)
    assert [got[i] for i in range(3)] == [want] * 3
    assert got[3] == "Short"
    assert [got[i] for i in (4, 5, 6, 7, 8, 10)] == ["", "", "no address", "plain text", "", ""]
    assert got[11] == "Ää"


def test_names_that_only_mention_an_aside_keep_the_article(spark):
    remarks = "<div id='comments'><p>" + "A reader's remark. " * 20 + "</p></div>"
    short = "<p>The article itself is short.</p>"
    wrappers = ["content has-sidebar", "no-sidebar", "entry comments-open", "social-story", "social", "layout sidebar"]
    pages = [(f"http://h{i}.example/", f"<body><div class='{w}'>{short}</div>{remarks}</body>") for i, w in enumerate(wrappers)]
    # An article element counts more than a longer text beside it; teasers and remarks stay out.
    pages.append(("http://a.example/", f"<div class='social'><article>{short}</article></div><div><a href=/>{'More ' * 50}</a></div>"
                                       f"<div class='related'><article><p>Teaser</p></article></div>{remarks}"))
    pages.append(("http://b.example/", f"<div>{short}<div class='site-footer'><p>Imprint</p></div></div>"))
    assert set(texts(spark, pages).values()) == {"The article itself is short."}


def test_common_layouts_keep_the_whole_article(spark):
    """Each page stands alone on its host, beside a menu and a footer."""
    long = "<p>" + "A sentence of the article. " * 40 + "</p>"
    body = " ".join(("A sentence of the article. " * 40).split())
    layouts = {
        f"<article><h1>Title</h1><div class='content'>{long}</div></article>": f"Title\n{body}",
        f"<div><p>Lead.</p><section>{long}</section></div>": f"Lead.\n{body}",
        f"<div class='intro'><p>First part.</p></div><div class='text'>{long}</div>": f"First part.\n{body}",
        f"<article><header><h1>Title</h1><p>By someone</p><nav><h2>Menu</h2></nav></header>{long}</article>": f"Title\n{body}",
        f"<div>{long}<p class='advert'>Buy<p>End.</p><p class='cookie-notice'>We use cookies</p></div>": f"{body}\nEnd.",
        f"<table><tr><td class='sidebar'><p>Links</p><ul><li>x</ul><td>{long}</td></tr></table>": body,
        f"<ul><li class='promo'>Buy<li>One</ul><div>{long}</div>": f"One\n{body}",
    }
    frame = "<body><nav><a href=/>Menu</a></nav>%s<footer>Imprint</footer></body>"
    got = texts(spark, [(f"http://h{i}.example/", frame % page) for i, page in enumerate(layouts)])
    assert [got[i] for i in range(len(layouts))] == list(layouts.values())


def test_a_page_with_its_article_elsewhere_ignores_the_agreed_path(spark):
    usual = "<body><div class='text'><p>" + "Usual words. " * 20 + "</p></div></body>"
    moved = "<body><div class='text'><p>See below.</p></div><div class='story'><p>" + "Moved words. " * 20 + "</p></div></body>"
    noisy = "<body><div><p>Once only</p></div><div class='text'><p>" + "Usual words. " * 20 + "</p></div></body>"
    got = texts(spark, [("http://a.example/", page) for page in [usual] * 4 + [moved, noisy]])
    assert got[4] == "See below.\n" + ("Moved words. " * 20).strip()
    assert got[5] == got[0] == ("Usual words. " * 20).strip()


def test_whole_table_keeps_exactly_the_articles(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.001", "pages").collect()
    got = {r["page_id"]: r for r in page_main_texts(spark, f"{data_root}/sf0.001").collect()}
    assert len(got) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [html.unescape(re.sub("<br>", " ", re.sub("</?b>", "", b))) for b in re.split("</?(?:p|h1)>", article)]
        want = "\n".join(" ".join(b.split()) for b in blocks if b.strip())
        assert (got[page["page_id"]]["text"], got[page["page_id"]]["n_chars"]) == (want, len(want))


def test_empty_table(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_very_long_pages(spark):
    long = "<article>" + "<p>" + "word " * 200_000 + "</p>" + "<p" * 20_000 + "</article>"
    assert texts(spark, [("http://a.example/", long)])[0].startswith("word word")
