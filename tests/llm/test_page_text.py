"""Main texts of made-up pages, with and without marked articles."""

import itertools
import json
import random

from starforge.llm import page_text

FRAME = '<html><head><title>T</title><style>p{{}}</style></head><body><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a><li><a>News</a></ul></nav><div class="cookie-notice">We use cookies</div>{}<aside>Side</aside><footer>&copy; us</footer><script>var t="</p>";</script></body></html>'


def texts(spark, pages):
    table = spark.createDataFrame([(i, u, h, "own") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, wrapper string")
    return {r.id: r.text for r in page_text.extract_text(table.repartition(4)).collect()}


def test_marked_articles(spark):
    body = '<article><h1>A &amp; B</h1><p><b>One<br>two\n three<p class=ad>Buy</p><p>caf&eacute;&nbsp;4 < 5</p><form>Name</form><ul><li>x<li>y</ul><section id="comments"><p>Nice!</p></section></article>'
    pages = [("http://a.example/1", FRAME.format(body)), ("https://A.example:80/2", FRAME.format("<article><p>Only</article>")), (None, None), ("x", ""), ("http://b/1", "<p>" + "long " * 60_000)]
    assert texts(spark, pages) == {0: "A & B One two three café 4 < 5 x y", 1: "Only", 2: "", 3: "", 4: ("long " * 60_000).strip()}


def test_pages_without_a_mark_beside_marked_ones(spark):
    plain = lambda i: f"<div><p>Plain text {i}.</p></div>"
    pages = [("http://d.example/", f"<article><p>Marked {i}.</p></article><div><p>Beside {i}</p></div>") for i in range(3)]
    pages += [(url, plain(i)) for i, url in enumerate(("http://d.example/x", "http://d.example/y", None, None))] + [(None, "<main>One</main>")]
    assert list(dict(sorted(texts(spark, pages).items())).values()) == [
        "Marked 0.", "Marked 1.", "Marked 2.", "Plain text 0.", "Plain text 1.", "Plain text 2.", "Plain text 3.", "One",
    ]


def test_articles_inside_wrappers_that_look_like_frames(spark):
    body = '<article><p>Text.</p><aside>Side</aside></article><div id="comments"><article>Nice!</article></div>'
    around = ('<div class="has-sidebar">{}</div>', '<div class="page no-sidebar">{}</div>', "<form>{}</form>", '<div class="widget-area">{}</div>', '<div class="main"><h1>Text.</h1><div class="has-sidebar">{}</div></div>')
    got = texts(spark, [(f"http://{i}.example/", wrapper.format(body)) for i, wrapper in enumerate(around)])
    assert got == {0: "Text.", 1: "Text.", 2: "Text.", 3: "Text.", 4: "Text. Text."}


def test_slots_tell_text_from_template_without_marks(spark):
    page = lambda i: f"<body><div><a>Link {i}</a> <a>Other {i}</a></div><div class=c{i}><p>Text {i} of this page.</p>" + "<p>More.</p>" * (i % 3) + "</div><div><span>Call us today</span></div></body>"
    got = texts(spark, [("http://c.example/", page(i)) for i in range(9)])
    assert got == {i: " ".join([f"Text {i} of this page."] + ["More."] * (i % 3)) for i in range(9)}


def test_articles_of_one_block_that_are_copies_or_begin_alike(spark):
    page = lambda text: f"<body><div class=text>{text}</div></body>"
    same, alike = "One article on all pages. " * 20, "A long beginning. " * 20
    pages = [("http://e.example/", page(same))] * 4 + [("http://f.example/", page(f"{alike}End {i}.")) for i in range(4)]
    pages += [("http://g.example/", page(f"{alike}End {i}.") + "<p>Call us today") for i in range(4)]
    assert texts(spark, pages) == dict(enumerate([same.strip()] * 4 + [f"{alike}End {i}." for i in range(4)] * 2))


def test_alignment_gives_optional_and_repeated_groups():
    wrappers = [page_text.wrapper_of(f"<h1>T</h1>{'<p>x</p>' * n}{'<pre>c</pre>' * (n == 2)}<h2>{n}</h2>") for n in (1, 2)]
    for pair in (wrappers, wrappers[::-1]):
        folded = page_text.align(*pair)
        assert [(x["path"], x["optional"], x["repeated"], x["text"]) for x in folded] == [
            ("h1", False, False, "T"), ("p", False, True, None), ("pre", True, False, "c"), ("h2", False, False, None),
        ]


def test_article_text_stays_whatever_its_names_say(spark):
    inside = '<h2 id="related-work">Related work</h2><section id="search-methods"><p>Methods.</p></section><div class="share-prices">Prices</div><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p>'
    frame = '<div class="related-posts">Read on</div><div class="post-comments-list">Nice!</div><div class="share">Send</div>'
    got = texts(spark, [("http://h.example/", f"<article><p>Text.</p>{inside}{frame}</article>")])
    assert got == {0: "Text. Related work Methods. Prices So x=2."}


def test_pages_of_very_many_blocks_align():
    page = lambda first: "".join(f"<{tag}>{i}</{tag}>" for i in range(50_000) for tag in ["pre" if (first + i) % 3 else "p"])
    a, b = page_text.wrapper_of(page(0)), page_text.wrapper_of(page(1))
    folded = page_text.align(a, b)
    assert {x["path"] for x in folded} == {"p", "pre"} and sum(x["chars"] for x in folded) == sum(x["chars"] for x in a + b)


def test_very_long_pages_without_order_align():
    draw = random.Random(3)
    a, b = (page_text.wrapper_of("".join(f"<{t}>{i}</{t}>" for i, t in enumerate(draw.choices(["p", "pre", "h2", "h3", "td"], k=20_000)))) for _ in range(2))
    assert sum(x["chars"] for x in page_text.align(a, b)) == sum(x["chars"] for x in a + b)


def test_sequences_of_blocks_become_repeated_groups():
    pairs = lambda n: page_text.wrapper_of(f"<h1>T</h1><dl>{''.join(f'<dt>{i}</dt><dd>a</dd><dd>b</dd>' for i in range(n))}</dl><p>End</p>")
    shape = [("h1", False), ("dl/dt", True), ("dl/dd", True), ("p", False)]
    assert [(x["path"], x["repeated"]) for x in pairs(1000)] == shape
    folded = page_text.fold([pairs(1), pairs(3), pairs(1000)])
    assert [(x["path"], x["repeated"]) for x in folded] == shape and {x["pages"] for x in folded} == {3}


def test_wrappers_do_not_depend_on_the_order_of_pages(spark):
    draw = random.Random(5)
    blocks = ["<h2>A</h2>", "<p>x</p>", "<pre>c</pre>", "<ul><li>1<li>2</ul>", "<div>Call us</div>", "<table><tr><td>1</table>"]
    pages = ["".join(draw.choices(blocks, k=draw.randint(0, 6))) for _ in range(40)]
    wrappers = [page_text.wrapper_of(page) for page in pages]
    assert len({json.dumps(page_text.fold(order)) for order in itertools.islice(itertools.permutations(wrappers[:5]), 120)}) == 1
    found = set()
    for parts in (1, 3, 16):
        table = spark.createDataFrame([("h", page) for page in draw.sample(pages, len(pages))], "host string, html string")
        found.add(page_text.infer_wrappers(table.repartition(parts)).first().wrapper)
    assert len(found) == 1


def test_alignment_is_the_same_for_pages_of_any_length():
    def by_table(a, b):
        common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a) - 1, -1, -1):
            for j in range(len(b) - 1, -1, -1):
                common[i][j] = common[i + 1][j + 1] + 1 if a[i] == b[j] else max(common[i + 1][j], common[i][j + 1])
        found, i, j = [], 0, 0
        while i < len(a) and j < len(b):
            if a[i] == b[j]:
                found.append((i, j))
                i, j = i + 1, j + 1
            elif common[i + 1][j] >= common[i][j + 1]:
                i += 1
            else:
                j += 1
        return found

    rng = random.Random(5)
    for n, m, paths in [(0, 4, 2), (1, 1, 2), *((rng.randrange(40), rng.randrange(40), rng.randrange(1, 9)) for _ in range(200)), (1100, 1000, 12)]:
        # The first and last paths differ, so all of both lists is compared.
        a = ["a", *(str(rng.randrange(paths)) for _ in range(n)), "a"]
        b = ["b", *(str(rng.randrange(paths)) for _ in range(m)), "b"]
        assert page_text._matches(a, b) == by_table(a, b)
