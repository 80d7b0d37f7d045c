"""Page text of made-up pages whose articles are known."""

import random

import pytest

from cardlake.llm.extraction import main_text

STORY = "This is a story of some length that goes on for a while, as stories in the papers do."


@pytest.mark.parametrize("menu", ["<a>Home</a> <a>News</a>", "<a>Home</a> | <a>News</a>", "<ul><li><a>Home</a><li><a>News</a></ul>"])
@pytest.mark.parametrize("notice", ["Copyright © 2024 Example", "(c) 2024 Example", "Example. All rights reserved."])
def test_plain_divs_lose_menu_and_notice(menu, notice):
    assert main_text(f"<div>{menu}</div><div>{STORY}</div><div>{notice}</div>") == STORY


def test_no_body_goes_for_its_size():
    links = "<ul><li><a>One</a><li><a>Two</a></ul>"
    assert main_text(f"<div>{STORY * 9}</div>{links}<div>{STORY}</div>") == f"{STORY * 9}\n\n{STORY}"
    assert main_text(f"<article>{STORY * 9}</article><p>{STORY}</p><article>End.</article>") == f"{STORY * 9}\n\nEnd."


def test_boxes_inside_an_article_go():
    box = "<div><p>Read more</p><a href=/x>Another story</a></div>"
    page = f"<article><h1>Copyright law changes</h1><p>{STORY}</p><div>Share this</div>{box}<p>End.</p></article>"
    assert main_text(page) == f"Copyright law changes\n\n{STORY}\n\nEnd."


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_random_pages_give_back_their_article(wrapper):
    draw = random.Random(wrapper)
    noise = ["<nav><a>Home</a></nav>", "<div class=ad>Buy this now</div>", "<ul><li><a>A</a><li><a>B</a></ul>", "<script>if (a<b) '</p>'</script>",
             "<form>Search <input></form>", "<!-- <p>old</p> -->", "<footer>© Example</footer>", "<aside><p>Also <b>new</b></p></aside>"]
    for _ in range(200):
        blocks = [" ".join(draw.choice(["rain", "caf&eacute;", "a &lt; b", "<b>sun</b>", "it&#39;s\n", "end."]) for _ in range(draw.randint(25, 60)))
                  for _ in range(draw.randint(1, 6))]
        article = "".join(f"<{tag}>{block}</{tag}>" for block in blocks for tag in [draw.choice(["p", "h2", "blockquote", "div"])])
        around = lambda: "".join(draw.choices(noise, k=draw.randint(0, 4)))
        known = {"&eacute;": "é", "&lt;": "<", "&#39;": "'", "<b>": "", "</b>": ""}
        want = []
        for block in blocks:
            for mark, text in known.items():
                block = block.replace(mark, text)
            want.append(" ".join(block.split()))
        assert main_text(f"<body>{around()}<{wrapper}>{article}</{wrapper}>{around()}") == "\n\n".join(want)
