"""Main text of web pages; every page here is made up."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest

from ledgerlens.llm import main_text

PARAGRAPHS = [
    "The harbour was rebuilt after the flood, and the new wall has held through four winters since.",
    "Not everyone agrees.",
    "Fishermen say that the boats now lie too far from the market, so the catch is sold along the coast.",
]
STORY = "<h1>A new harbour</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = "\n\n".join(["A new harbour", *PARAGRAPHS])
MENU = "<ul>" + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in ("Home", "News", "Sport", "Contact")) + "</ul>"

PAGES = {
    "named elements": f"<nav>{MENU}</nav><main><article>{STORY}</article></main><footer>&copy; The Paper. All rights reserved.</footer>",
    "class names": f"<div id=topMenu>{MENU}</div><div class='cookie-notice'><p>We use cookies to make this page better for you.</p></div>"
    f"<div class='post-content'>{STORY}</div><div class=sidebar><p>Our readers also liked these other stories of the week.</p></div>"
    "<div id=comments><article><p>What a lovely harbour this is, I was there myself last summer.</p></article></div>",
    "no names": f"<div>{MENU}</div><div>{STORY}</div><div><a href=/a>Terms</a> <a href=/b>Privacy</a></div>",
    "inside the article": f"<article><header>{STORY}</header><div class=ad>Buy new boats today, they are cheap and fast.</div>"
    "<form><label>Your name</label><input><button>Send</button></form><aside>More about harbours and walls.</aside></article>",
    "about the page": f"<body class='has-sidebar'><article class='post comments-open'>{STORY}</article></body>",
    "table layout": f"<table><tr><td>{MENU}<td>{STORY}</table>",
    "one form around all": f"<form id=aspnet><div>{MENU}</div><div class=content>{STORY}</div></form>",
    "unseen": f"<head><title>No</title><style>p{{}}</style></head><!-- <p>no</p> --><script>'<p>no</p>'</script><p hidden>Not to be seen by any reader at all.</p>{STORY}",
}


@pytest.mark.parametrize("name", PAGES)
def test_boilerplate_goes_and_the_article_stays(name):
    assert main_text.main_text(PAGES[name], main_text.FIRST_WEIGHTS) == TEXT


def test_references_and_white_space():
    page = "<article><p>Fish &amp;\n\tchips&nbsp;cost &#8364;5 <b>to</b>day,<br>a &lt;b&gt; sign says.<p>1 < 2 and 3 > 2.</article>"
    assert main_text.main_text(page, main_text.FIRST_WEIGHTS) == "Fish & chips cost €5 today, a <b> sign says.\n\n1 < 2 and 3 > 2."


def test_cut_costs_no_more_than_any_labelling():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randrange(1, 8)
        scores = [rng.randrange(-9, 10) for _ in range(n)]
        edges = {p: rng.randrange(1, 9) for p in itertools.combinations(range(n), 2) if rng.random() < 0.5}

        def cost(label):
            return sum(abs(s) for s, kept in zip(scores, label) if s and kept != (s > 0)) + sum(
                w for (a, b), w in edges.items() if label[a] != label[b]
            )

        assert cost(main_text.cut(scores, edges)) == min(map(cost, itertools.product((False, True), repeat=n)))


@pytest.mark.parametrize("piece", ["<", "<a ", '<a b="', "<!--", "</", "&amp", "<div>x", "<p>one two three</p><li>a</li>"])
def test_hostile_pages_take_time_in_proportion(piece):
    start = time.monotonic()
    main_text.main_text(piece * (1_000_000 // len(piece)), main_text.FIRST_WEIGHTS)
    assert time.monotonic() - start < 30


def test_tables_of_pages(spark):
    rows = [(i, f"http://{i}", html, "x", "y") for i, html in enumerate([*PAGES.values(), *PAGES.values(), None, "", "<p>", "<nav>a</nav>"])]
    pages = spark.createDataFrame([*rows, rows[0], (None, None, None, None, None)], "page_id long, url string, html string, text string, n_chars string")
    weights = main_text.train(pages)
    assert not np.allclose(weights, main_text.FIRST_WEIGHTS)
    got = main_text.extract(pages.repartition(3), weights).collect()
    want = dict.fromkeys(range(2 * len(PAGES)), TEXT)
    assert len(got) == len(rows) + 2 and all(
        (r.text, r.n_chars) == (want.get(r.page_id, ""), len(want.get(r.page_id, ""))) for r in got
    )
    none = pages.limit(0)
    assert np.array_equal(main_text.train(none), main_text.FIRST_WEIGHTS)
    assert main_text.extract(none, weights).count() == 0
