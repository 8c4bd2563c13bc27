import itertools
import re
import time

from moodlens.llm import pages


def test_held_out_pages():
    """Each labelled page is read by a field that hasn't seen it."""
    known = [pages.labelled(x) for x in pages.example_pages()]
    right = total = 0
    for k, (page, labels) in enumerate(known):
        got = pages.Field(known[:k] + known[k + 1 :]).best(page)
        right += sum(a == b for a, b in zip(got, labels))
        total += len(labels)
    assert right >= 0.9 * total, (right, total)


def test_whole_pages(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/x">The</a></li></ul></nav><!-- ad --><div class="ad">Buy.</div><article><h1>A &amp;amp; B%%%</h1>
    <p><b>One &lt;b&gt;  two&nbsp;&#8217;\n three.<br><p>And.</p><p>x</p><p>Last   <i>wo</i>rd</p><div class="comments"><p>I liked
    this very much, thanks for it!</p></div></article><footer>&copy; me &middot; Short text here.</footer></body></html>"""
    want = "A &amp; B%%%\nOne <b> two ’ three.\nAnd.\nx\nLast word"
    long = "<article>" + "<p>word and word.</p>" * 20000 + "</article>"
    rows = [(1, page, 1), (1, page, 1), (2, None, 1), (3, "", 1), (4, "<", 1), (5, long, 1), (6, "<div><p", 1)]
    found = pages.extract(spark.createDataFrame(rows, "page_id long, html string, text int")).collect()
    got = {r.page_id: r.text for r in found}
    assert len(found) == 7 and got[1] == want and got[2] == got[3] == "" and got[5] == "\n".join(["word and word."] * 20000)
    assert pages.extract(spark.createDataFrame([], "html string")).count() == 0


def test_broken_pages():
    """Missing end tags, comments without an end and odd declarations take time in proportion to the page."""
    field = pages.Field([pages.labelled(x) for x in pages.example_pages()])
    many = 100_000
    started = time.monotonic()
    for start, text in (("<div>x" * many, ["x"] * many), ("<b>x" * many, ["x" * many]), ("<i><div>" + "<b>" * many + "</i>x" * many, ["x" * many]),
                        ("x" + "<!--" * many, ["x"]), ("x" + "</a" * many, ["x"]), ("<form>" * many + "x", ["x"]), ("<div>" * many + "x<hr>" * 2, ["x"] * 2)):
        assert [x[0] for x in pages.blocks(start)] == text
        pages.main_text(start, field)
    assert time.monotonic() - started < 60
    for page in ("<![x]>One.<p>Two.", "<![if !x]>One.<![endif]--><p>Two.", "<![CDATA[x]]>One.<p>Two.<", "One.<p>Two.<!-- > <p>Three."):
        assert [x[0].rstrip("<->") for x in pages.blocks(page)] == ["One.", "Two."], page


def test_most_likely_labels():
    """The decoder finds the best of all labelings of short pages."""
    field = pages.Field([pages.labelled(x) for x in pages.example_pages()], rounds=20)
    known = [block for x in pages.example_pages() for block in pages.labelled(x)[0]]
    for n in range(1, 9):
        for start in range(0, len(known) - n, 7):
            page = known[start : start + n]

            def score(labels):
                nodes = sum(field.score[f][label] for block, label in zip(page, labels) for f in block)
                return nodes + sum(field.moves[a, b] for a, b in itertools.pairwise(labels))

            assert abs(score(field.best(page)) - max(map(score, itertools.product((0, 1), repeat=n)))) < 1e-9


def test_head_without_end():
    """The end of a head may be left out, and so may the start of the body."""
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x>No</noscript><style>p{}</style>\n"
    for start in ("<body>", "<body><div>", "<div>", "<p>", "", "</head><body>"):
        assert [x[0] for x in pages.blocks(f"{head}{start}One.<p>Two.")] == ["One.", "Two."], start
    assert [x[0] for x in pages.blocks("<head><noscript><img src=x><body><p>One.")] == ["One."]


def test_forms():
    """Forms to fill in go; a text inside a form that spans the page, or its column, stays."""
    field = pages.Field([pages.labelled(x) for x in pages.example_pages()])
    story = "<h1>Rain at last</h1><p>After nine dry weeks it rained all night, and the wells are full again.</p><p>Farmers danced.</p>" \
        "<p>The mayor lifted the ban on watering gardens, though only for the mornings and not on Sundays.</p>"
    want = [x for x in re.split(r"<[^>]*>", story) if x]
    top, end = '<div id="nav"><a href="/">Home</a></div>', '<div class="footer"><p>All rights reserved.</p></div>'
    sign_up = '<form action="/join"><p>Join our list and get the news by mail every week.</p><label>Address</label><input name="a">' \
        "<select><option>Daily<option>Weekly</select><textarea>Hello</textarea><button>Send</button></form>"
    for body in (
        f'<form id="form1">{top}<div id="content">{story}</div>{end}</form>',
        f"<form>{top}<div><div>{story}</div></div>{end}</form>",
        f"{top}<form><article>{story}</article></form>{end}",
        f"{top}<article>{story}{sign_up}</article>{end}",
        f"{top}<article>{story}</article>{sign_up}{end}",
        f'<form id="form1">{top}<div class="content">{story}</div><div class="newsletter"><p>Join our list.</p></div>{end}</form>',
    ):
        assert pages.main_text(f"<html><head></head><body>{body}</body></html>", field).split("\n") == want, body


def test_articles_of_the_test_data(spark, data_dir):
    """In the test data, the main text of a page is its article element."""
    import html

    for r in pages.extract(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")).collect():
        inside = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        lines = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", x)).split()) for x in re.split(r"</?(?:h1|p)>", inside)]
        assert r.text == "\n".join(filter(None, lines)), r.page_id
