"""Tests for HTML main-text extraction. All pages are synthetic."""

import math
import random

import pytest

from dealmill.llm import dom, html_text
from dealmill.llm.html_text import (
    extract_main_text,
    find_density_peak,
    html_to_main_text,
    compute_densities,
)
from tests.llm.corpora import (
    assert_other_columns_are_kept,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, values

TITLE = "A title"
FIRST, SECOND, THIRD, OTHER = (random_text(seed, 60, per_line=60) for seed in range(4))
STORY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE = f"<h1>{TITLE}</h1>{STORY}"
FIRST_WITH_LINKS = " ".join(
    word if index % 5 else f"<a href=/x>{word}</a>"
    for index, word in enumerate(FIRST.split())
)
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
READER_COMMENTS = f"<div><a href='/u'>reader</a><p>{OTHER}</p></div>" * 6

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>{TITLE}</h1></header>{STORY}
        <footer>Tags</footer></article><aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>""",
    "named": f"""<div id=header>Site</div><div class=cookieNotice>{OTHER}</div><div class="page has-sidebar">
        <div class=post>{ARTICLE}<div class=ad-slot>Buy now</div></div><div class=sidebar>Hello</div></div>""",
    "unnamed": f"""<div>{LINKS}</div><div>We use cookies on this site.</div><div><div>{ARTICLE}</div>
        <div><h3>More</h3>{LINKS}<p>About us</p></div></div><div>All rights reserved</div>""",
    "long comments": f"<div>{ARTICLE}</div><div id=comments><p>{OTHER}</p>{READER_COMMENTS}</div>",
    "unnamed comments": f"<div><div>{ARTICLE}</div><div><h3>Replies</h3>{READER_COMMENTS}</div></div>",
    "unnamed plain comments": f"<div>{ARTICLE}</div><div>{f'<div><p>{OTHER}</p></div>' * 6}</div>",
    "nested articles": f"<article>{ARTICLE}<section>{f'<article><p>{OTHER}</p></article>' * 5}</section></article>",
    "teasers": f"<article><h2><a href=/1>Other</a></h2><p>Teaser</p></article><div>{ARTICLE}</div>",
    "title outside": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><div>{STORY}</div></div><div>Imprint</div>",
    "split by an advert": f"""<div><div class=part><h1>{TITLE}</h1><p>{FIRST}</p><p>Short.</p></div>
        <div><a href=/x>Buy</a></div><div class=part><p>{SECOND}</p><p>{THIRD}</p></div></div>{LINKS}""",
    "sections": f"""<nav>{LINKS}</nav><main><h1>{TITLE}</h1><p>{FIRST}</p><section><p>Short.</p></section>
        <section><p>{SECOND}</p><p>{THIRD}</p></section></main>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td colspan=2>Imprint</table>",
    "line breaks": f"{LINKS}<div><b>{TITLE}</b><br>{FIRST}<br>Short.<br>{SECOND}<br>{THIRD}</div><div>Bye</div>",
    "divs as paragraphs": f"{LINKS}<div>{ARTICLE.replace('p>', 'div>')}</div><div>Imprint</div>",
    "wrapped in a form": f"<form><div>{LINKS}</div><div>{ARTICLE}<form>Mail <input></form></div></form>",
    "link list inside": f"<article>{ARTICLE}{LINKS}<p hidden>Secret</p><p style='display: none'>Secret</p></article>",
    "comments inside": f"<article>{ARTICLE}<div><h3>Replies</h3>{READER_COMMENTS}</div></article>",
    "box in the main region": f"<main><div>{ARTICLE}</div><div><p>About us</p><a href=/more>More</a></div></main>",
    "title in a box": f"<div><div><h1>{TITLE}</h1></div><div>{STORY}</div></div><div>Imprint</div>",
    "long notice first": f"<div>{f'<p>{OTHER}</p>' * 4}</div><div>{ARTICLE}</div>",
    "site name as a heading": f"<div><div><h1>Site</h1>All the news</div><div>{ARTICLE}</div></div>",
    "form and a long script": f"<form>{LINKS}<div><h2>{TITLE}</h2>{STORY}</div></form><script>{OTHER * 9}</script>",
    "topics as classes": f"{LINKS}<div class='post tag-ads category-social-media'><h2>{TITLE}</h2>{STORY}</div>",
    "settings as classes": f"{LINKS}<article class=comments-open><h2>{TITLE}</h2>{STORY}</article>",
    "menu of topics": f"<main>{ARTICLE}<section class=category-menu>Sport</section></main>",
    "wrapper named after its sidebar": f"""<div class=content-sidebar-wrap><div><h2>{TITLE}</h2>{STORY}</div>
        <div class=sidebar>About us</div></div>""",
    "page builder": f"<div class=widget><h2>{TITLE}</h2>{STORY}</div><div class=widget><p>{OTHER}</p></div>",
    "screen reader hints": f"""<main><a class=skip-link href=#top>Skip</a>{ARTICLE}<p aria-hidden=true>Share</p>
        <section aria-label=Advertisement>Buy now</section><div role='Complementary note'>{OTHER}</div></main>""",
    "behind a dialog": f"<div aria-hidden=true>{ARTICLE}</div><div role=dialog>We use cookies.</div>",
    "labelled by its heading": f"<article><section aria-label='Social life'>{ARTICLE}</section></article>",
    "microdata": f"<article>{ARTICLE}<div itemprop=comment><p>{OTHER}</p></div></article>",
    "fallbacks": f"<article>{ARTICLE}<datalist><option>One</datalist><noframes>No frames</noframes></article>",
    "folded": f"<article><h1>{TITLE}</h1><div hidden=until-found>{STORY}</div></article>",
    "topics as ids": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><section id=side-effects><p>Short.</p></section>
        <div id=related-work><p>{SECOND}</p></div><section id=social-life><p>{THIRD}</p></section></article>""",
    "boxed sections": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><p>Short.</p>
        <div><div><p>{SECOND}</p></div><div><p>{THIRD}</p></div></div></article>""",
    "boxed sections without an article": f"""{LINKS}<div><h1>{TITLE}</h1><p>{FIRST}</p><p>Short.</p>
        <div><div><p>{SECOND}</p></div><div><p>{THIRD}</p></div></div></div>""",
    "beside a teaser": f"<div><h2>{TITLE}</h2>{STORY}</div><article><h3>Next</h3><p>A teaser.</p></article>",
    "lead with links in a box": f"""{LINKS}<div><h1>{TITLE}</h1><div class=lead><p>{FIRST_WITH_LINKS}</p></div>
        <div class=body><p>Short.</p><p>{SECOND}</p><p>{THIRD}</p></div></div><div>Bye</div>""",
    "unnamed comments in the main region": f"<main><div>{ARTICLE}</div><div>{READER_COMMENTS}</div></main>",
    "header of a post": f"{LINKS}<div class=post><header><h1>{TITLE}</h1></header>{STORY}</div>",
    "long sidebar": f"<div><h2>{TITLE}</h2>{STORY}</div><div class=sidebar-content>{f'<p>{OTHER}</p>' * 9}</div>",
    "bare": ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x='</p>'</script></head>"
    assert (
        html_to_main_text(f"{head}<body>{LAYOUTS[layout]}</body>")
        == f"{TITLE} {FIRST} Short. {SECOND} {THIRD}"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp; b &lt;i&gt; &#233;&#x1F600;&nbsp;&eacute; &amp;amp;</p>",
            "a & b <i> é😀 é &amp;",
        ),
        (
            "<div><p> in<b>li</b>ne\n\t<a href=x>link</a>,<br>an<p><b>open<p>end</div></i>",
            "inline link, an open end",
        ),
        (
            "<article><p>a<!-- no --><![if x]><![odd]>b</p><ul><li>one<li>two</ul></article>",
            "ab one two",
        ),
        (
            "<article><pre><code><span class=comment># why</span></code></pre></article>",
            "# why",
        ),
        (
            "<article><h2 id=social-life>Social life</h2><p>Text</p></article>",
            "Social life Text",
        ),
        (
            f"<nav>{LINKS}</nav><div class=ad>{OTHER}</div><article><h1></h1></article><footer>Bye</footer>",
            "",
        ),
        (f"<nav>{LINKS}</nav><div>{OTHER}</div><article><h1></h1></article>", OTHER),
        (
            "<article><h1>Title</h1><p>Short story.</p></article><div>About this site.</div>",
            "Title Short story.",
        ),
        (
            f"<main><h1>Title</h1><p>Short story.</p></main><div>{OTHER[:210]}</div>",
            "Title Short story.",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<div>{LINKS}</div>", ""),
        (f"<div>{LINKS}</div><div><h1>Title</h1></div>", "Title"),
    ],
    ids=range(13),
)
def test_decodes_entities_and_normalizes_whitespace(html, text):
    assert html_to_main_text(html) == text


@pytest.mark.parametrize(
    "rest",
    ['<a href="/cut', "</p", "<a " * 200_000, "<!-- <p>x " * 200_000],
    ids=range(4),
)
def test_drops_unterminated_markup(rest):
    assert html_to_main_text(f"<p>1 < 2 &amp; more {rest}") == "1 < 2 & more"


def test_density_is_chars_per_tag_with_link_penalty():
    body = dom.parse(
        f"<div><p>{'x' * 80}</p><p>{'y' * 10}<a href=z>{'z' * 10}</a></p></div>"
    )
    compute_densities(body)
    (div,) = body.children
    plain, linked = div.children
    assert div.density == pytest.approx(
        100 / 3 * math.log(30, math.log(100 / 90 * 10 + 10 + math.e))
    )
    assert (
        div.density_sum == plain.density + linked.density
        and plain.density > 20 * linked.density
    )


def random_tree(
    rng: random.Random, tags: list[str], depth: int = 4
) -> tuple[str, list] | str:
    """Generate a random node: either a text string or a (tag with attributes, children) tuple."""
    if depth == 0 or rng.random() < 0.25:
        return " ".join(
            f"w{rng.getrandbits(40)}" for _ in range(int(rng.expovariate(0.15)) + 1)
        )
    tag = rng.choice(tags)
    child_tags = (
        [other for other in tags if other != tag] if tag.startswith("a ") else tags
    )
    children = [
        random_tree(rng, child_tags, depth - 1) for _ in range(rng.randint(0, 4))
    ]
    return tag, [
        ("b", [child]) if isinstance(child, str) else child for child in children
    ]


def as_html(tree: tuple[str, list] | str) -> str:
    if isinstance(tree, str):
        return f" {tree} "
    return f"<{tree[0]}>{''.join(map(as_html, tree[1]))}</{tree[0].split()[0]}>"


def brute_force_densest_subtree(body: tuple[str, list]) -> tuple[list[int], float]:
    """Recursively find the subtree with the highest density sum; return its path from the body and the threshold."""

    def totals(tree: tuple | str, in_link: bool) -> list[int]:
        if isinstance(tree, str):
            return [len(tree), len(tree) * in_link, 0, 0]
        child_totals = [
            totals(child, in_link or tree[0] == "a href") for child in tree[1]
        ]
        tag_counts = [
            [0, 0, child[0] != "b", child[0] == "a href"]
            for child in tree[1]
            if not isinstance(child, str)
        ]
        return [sum(column) for column in zip([0] * 4, *child_totals, *tag_counts)]

    page_chars, page_link_chars, _, _ = totals(body, False)

    def density(tree: tuple | str, in_link: bool) -> float:
        chars, link_chars, tags, link_tags = totals(tree, in_link)
        if not chars:
            return 0
        base = math.log(
            chars / (chars - link_chars or 1) * (link_chars or 1)
            + page_link_chars / page_chars * chars
            + math.e
        )
        return (
            chars
            / (tags or 1)
            * math.log(chars / (link_chars or 1) * (tags or 1) / (link_tags or 1), base)
        )

    def score_subtrees(
        tree: tuple | str, in_link: bool, path: list[int], min_density: float
    ) -> list[tuple]:
        if isinstance(tree, str):
            return []
        min_density, in_link = (
            min(min_density, density(tree, in_link)),
            in_link or tree[0] == "a href",
        )
        descendants = [
            entry
            for n, child in enumerate(tree[1])
            for entry in score_subtrees(child, in_link, [*path, n], min_density)
        ]
        return [
            (sum(density(child, in_link) for child in tree[1]), path, min_density),
            *descendants,
        ]

    return max(score_subtrees(body, False, [], math.inf), key=lambda entry: entry[0])[
        1:
    ]


def test_density_peak_and_threshold_match_brute_force_on_random_trees():
    rng = random.Random(1)
    tags = ["div", "div", "section", "ul", "a href"]
    for _ in range(2000):
        tree = ("body", [("div", [random_tree(rng, tags, depth=3)]) for _ in range(3)])
        path, threshold = brute_force_densest_subtree(tree)
        expected = body = dom.parse(as_html(tree))
        compute_densities(body)
        for index in path:
            expected = expected.children[index]
        assert find_density_peak(body) == (expected, pytest.approx(threshold))
        text = html_to_main_text(as_html(tree))
        for dense in (
            child
            for child in expected.children
            if child.density >= threshold and not child.link_chars
        ):
            assert (
                " ".join(node.text.strip() for node in dense.walk() if node.text)
                in text
            )


def test_output_is_subsequence_of_page_words_for_random_nesting():
    rng = random.Random(2)
    tags = "div,div,p,p,h1,h2,article,main,section,nav,header,form,ul,li,td,a href,div class=ad,div hidden".split(
        ","
    )
    for _ in range(3000):
        page = "".join(as_html(random_tree(rng, tags)) for _ in range(3))
        remaining = iter(page.split())
        assert all(word in remaining for word in html_to_main_text(page).split())


@pytest.mark.parametrize(
    "layout",
    ["unnamed", "unnamed comments", "table", "beside a teaser", "named", "semantic"],
)
def test_extraction_depends_on_text_density(monkeypatch, layout):
    expected = html_to_main_text(LAYOUTS[layout])
    monkeypatch.setattr(html_text, "_composite_density", lambda node, body: 0.0)
    assert html_to_main_text(LAYOUTS[layout]) != expected


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 6000
    pages = [
        (1, None),
        (2, ""),
        (None, "<p>😀 é</p>"),
        (3, "<p>x"),
        (3, "<p>x"),
        (4, long_page),
    ]
    texts = ["", "", "😀 é", "x", "x", " ".join([FIRST] * 6000)]
    pages_df = make_df(
        spark,
        "page_id bigint, html string, text string",
        [(*page, "mine") for page in pages],
    )
    extracted_df = extract_main_text(with_clashing_columns(pages_df))
    expected = [(page_id, text, len(text)) for (page_id, _), text in zip(pages, texts)]
    assert_same_rows(values(extracted_df, "page_id", "text", "n_chars"), expected)
    assert_other_columns_are_kept(extracted_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0
