"""Main text of pages: marked articles, and pages that only their site's repeated words can tell from its furniture."""

from __future__ import annotations

import html
import os
import re

import pytest

from drivefleet.llm.page_text import main_text, page_blocks, page_texts

MENU = "<div>Home</div><div>All our news</div><div>About us and the team</div>"
NOTICE = "<p>We use small files to make this site work for you &amp; others.</p>"


def test_blocks_and_furniture():
    page = (
        "<html><head><title>T</title><style>p{}</style><script>if (a</p>b) x();</script></head><body><header>Top</header><nav><ul><li>Menu<li>More</ul></nav>"
        '<div class="big ad-box"><p>Buy</p></div><article class="no-sidebar"><h1>A &lt;b&gt;\n title</h1><p>One<br>two&nbsp;x<p>a<i>b</i>c <script>1</script>d'
        '<aside>Side</aside><div><p>Three</p></div><ul><li>four<li>five</ul><div id="comments"><p>Nice!</p></div><table><tr><td>6<td>7</table></article>'
        "<!-- gone --><footer>&copy; x</footer> tail"
    )
    blocks = page_blocks(page)
    assert [t for k, t in blocks if k == "article"] == ["A <b> title", "One two\xa0x", "abc d", "Three", "four", "five", "6", "7"]
    assert [t for k, t in blocks if k == "plain"] == ["tail"]
    assert [t for k, t in blocks if k == "furniture"] == ["Top", "Menu", "More", "Buy", "Side", "Nice!", "© x"]


def test_repeated_words_of_a_site_are_cut(spark):
    """Pages without a marked article keep what no other page of their host has; hosts don't share their furniture."""
    own = {i: f"<div>Story {i} tells of place {i * 7} and its people.</div><div>The end of {i}.</div>" for i in range(1, 6)}
    rows = [(i, f"http://Site.example/{i}", f"<body>{MENU}{text}{NOTICE}") for i, text in own.items()]
    rows += [(10, "http://other.example/", f"<body>{MENU}<p>Only here</p>"), (11, "http://site.example/a", f"{MENU}<article><p>{NOTICE}</p></article>{NOTICE}")]
    rows += [(12, None, None), (13, "x", ""), (14, "http://site.example/main", f"<main>{MENU}</main>"), (15, "http://big.example", "<p>w 1" * 20_000)]
    rows += [(10, "http://other.example/", f"<body>{MENU}<p>Only here</p>")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string").repartition(4)
    found = sorted(tuple(r) for r in main_text(df).collect())
    texts = {page: text for page, _, text in found}
    assert len(found) == len(rows) and {(p, u) for p, u, _ in found} == {r[:2] for r in rows}
    for i in own:
        assert texts[i] == f"Story {i} tells of place {i * 7} and its people.\nThe end of {i}."
    assert texts[10] == "Home\nAll our news\nAbout us and the team\nOnly here"
    assert texts[11] == html.unescape(NOTICE[3:-4]) and texts[14] == "Home\nAll our news\nAbout us and the team"
    assert (texts[12], texts[13], texts[15]) == ("", "", "\n".join(["w 1"] * 20_000))
    assert main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_articles_of_a_data_folder(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = {r.page_id: r for r in page_texts(spark, root).collect()}
    pages = spark.read.parquet(f"{root}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        inner = re.search("<article>(.*)</article>", page.html or "", re.S)
        blocks = re.split(r"</?(?:h1|p)>", inner[1]) if inner else []
        blocks = [" ".join(re.split(r"[ \t-\r]+", html.unescape(re.sub("<[^>]*>", " ", block)))).strip(" ") for block in blocks]
        text = "\n".join(filter(None, blocks))
        assert (found[page.page_id].url, found[page.page_id].text, found[page.page_id].n_chars) == (page.url, text, len(text))
