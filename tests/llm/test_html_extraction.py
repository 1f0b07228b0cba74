"""Test main text extraction from single pages and by per-host consensus. All pages and sites are synthetic."""

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import by_id, prose, with_clashing_columns
from tests.support.compare import assert_rows, collect_rows
from threadmill.llm.html_extraction import extract_main_text, find_consensus_paths
from threadmill.llm.html_outline import Outline

PAGE_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Site</title><style>p>a{}</style><script>x="</p>"</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><a href=/>Home</a></nav>
<div id="cookie-notice"><div>We ask for your consent at great length, far longer than any article here.</div></div>
<main><article class="post post-17 tag-social"><header><h1>A  title</h1></header><div class="share">Share</div>
<p>First &amp; <b>fore</b>most,<br>caf&eacute;&#33;<span class=ad>Buy</span><p>Second\n <a href="a>b">link</a>.
<form><input name=q><button>Go</button></form><ul><li>one<li>two</ul><p hidden>Secret</p><!-- <p>note</p> -->
<section class="comments"><article><p>A reader writes far more than the author ever did here.</article></section>
</article><aside>More stories</aside></main><footer>Imprint</footer>"""
TOPICS = ["binary-search", "side-effects"]
TEXT_WITH_HEADING = "News\n\nAll that happened."


def extract_single_page_text(html):
    outline = Outline(html)
    return outline.text_of([outline.best()] if outline.best() else [])


def create_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_non_semantic_page(page_id, article, sidebar, layout="c1"):
    inner_html = f'<div class="{layout} item-{page_id}"><p>{article}</p></div><div class="c2"><p>{sidebar}</p></div>'
    return f'<div class="wrap">{inner_html}</div>'


@pytest.mark.parametrize(
    "html, text",
    [
        (
            PAGE_WITH_BOILERPLATE,
            "A title\n\nFirst & foremost, café!\n\nSecond link.\n\none\n\ntwo",
        ),
        (
            "<form><div class=menu>Menu</div><article><p>Inside a form</article></form>",
            "Inside a form",
        ),
        (
            "<div><a href=a>News</a> | <a href=b>Sport</a> | <a href=c>More</a></div><div><p>Hi</div>",
            "Hi",
        ),
        (
            "<div><h1>Title</h1><div class=text><p>A much longer body.</div></div>",
            "Title\n\nA much longer body.",
        ),
        (
            "<table><tr><td class=nav>Links<td><P>Cell</P><p>text</table>",
            "Cell\n\ntext",
        ),
        (
            "<article><p>1 < 2 &lt;b&gt;<svg/><p>cut off <a href='x",
            "1 < 2 <b>\n\ncut off",
        ),
        ("<p>Before<script>never closed <p>code", "Before"),
        (f"bare text &#{'9' * 5000};", "bare text �"),
        ("<nav><div>Only a menu</div></nav><footer>and a footer</footer>", ""),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<td>one<br>line<br> <br>next", "one line\n\nnext"),
        (
            f"<div><p>Short.<div><h3>2 Comments:</h3><div><p>{prose(1, 99)}</div></div></div>",
            "Short.",
        ),
        (
            "<div><div>Advertisement</div><h2 id=related-work>Work</h2><p>Text</div>",
            "Work\n\nText",
        ),
        (
            "<div><h1>Site</h1><div>A motto</div><article><p>The story.</article></div>",
            "The story.",
        ),
        ("<article class=ad-free><p>Kept.</article><a>1</a><a>2</a><a>3</a>", "Kept."),
        ("<p>Text" + "<div>Comments" * 50_000, "Text"),
        (
            "<title>News | Site</title><div><div><h2>News</h2></div><div>All that happened.</div></div>Else",
            TEXT_WITH_HEADING,
        ),
        (
            "<article><h1>News</h1><div class=adSlot>Buy</div>All that happened.<i aria-hidden=true>x</i>",
            TEXT_WITH_HEADING,
        ),
    ],
    ids=range(18),
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


@pytest.mark.parametrize(
    "inside, text",
    [
        *(
            (f'<section id="{name}"><p>Kept.</section>', "Kept.")
            for name in ("discussion", "related-work")
        ),
        *(
            (f'<div {attr}="{name}">Kept.</div>', "Kept.")
            for attr in ("id", "class")
            for name in TOPICS
        ),
        (
            '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        (
            '<p>Use <code><i class="token comment">// this</i></code><b class=ad>Buy</b>.',
            "Use // this.",
        ),
        (
            "<ul><li><a href=a>Flour</a><li><a href=b>Salt</a><li><a href=c>Water</a></ul>",
            "Flour\n\nSalt\n\nWater",
        ),
        *(
            (f'<p>Kept.<div class="{name}">Gone.</div>', "Kept.")
            for name in ("related-posts", "disqus-comments")
        ),
        (
            '<p>Kept.<section id="comments">Gone.</section><div class="share-this"><a href=a>Tweet</a></div>',
            "Kept.",
        ),
    ],
)
def test_removes_only_unambiguous_boilerplate_from_article(inside, text):
    for wrapper in ("<article>{}</article>", '<div class="text">{}</div>'):
        assert (
            extract_single_page_text(wrapper.format(f"<p>{prose(1, 40)}</p>{inside}"))
            == f"{prose(1, 40)}\n\n{text}"
        )


def test_extracts_articles_inside_boilerplate_like_wrappers(spark):
    wrappers = [
        '<form id="aspnetForm">',
        '<div class="content-sidebar-wrap">',
        '<div class="sidebar-right">',
    ]
    page = '{}<div class="menu">Home</div><div class="content"><h2>News</h2><p>{}</div><div class="sidebar">More</div>'
    rows = [
        (i, f"http://{i % 3}.example/", page.format(wrappers[i % 3], prose(i, 50)))
        for i in range(30)
    ]
    actual = by_id(extract_main_text(create_pages_df(spark, rows)), "page_id")
    assert all(actual[i]["text"] == f"News\n\n{prose(i, 50)}" for i in range(30))


def test_consensus_matches_reference_across_many_hosts(spark):
    rng, pages = random.Random(1), []
    for seed in range(150):
        containers = zip(
            rng.sample("abcd", rng.randint(1, 3)), rng.sample([300, 20, 30], 3)
        )
        pages.append(
            (
                f"{rng.randrange(12)}.example",
                {name: prose(f"{seed}{name}", size) for name, size in containers},
            )
        )
    pages = [
        (host, containers)
        for host, containers in pages
        if max(map(len, containers.values())) > 1000
    ]
    # On this host, a and b tie with two out of three votes each.
    pages += [("tie.example", {name: prose(name, 300)}) for name in "aabb"]
    pages.append(
        ("tie.example", {"a": prose(1, 20), "b": prose(2, 30), "c": prose(3, 300)})
    )
    votes = Counter(
        (host, max(containers, key=lambda name: len(containers[name])))
        for host, containers in pages
    )
    page_counts = Counter(
        (host, name) for host, containers in pages for name in containers
    )

    def get_expected_text(host, containers):
        def ranking_key(name):
            support = votes[host, name] / page_counts[host, name]
            checksum = zlib.crc32(f">body>div.{name}".encode())
            has_consensus = votes[host, name] >= 2 and support > 0.5
            return (
                (support, votes[host, name], checksum)
                if has_consensus
                else (0, len(containers[name]))
            )

        return containers[max(containers, key=ranking_key)]

    htmls = [
        "".join(
            f'<div class="{name}"><p>{text}</div>' for name, text in containers.items()
        )
        for _, containers in pages
    ]
    rows = [
        (i, f"http://{host}/", html)
        for i, ((host, _), html) in enumerate(zip(pages, htmls))
    ]
    actual = by_id(extract_main_text(create_pages_df(spark, rows)), "page_id")
    assert [actual[i]["text"] for i in range(len(pages))] == [
        get_expected_text(*page) for page in pages
    ]


@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <li> <td> <a> </a> <svg> </body> <!-- < & x =" >'.split()
        )
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_single_page_text(" ".join(fragments)).split("\n\n")
    )


def test_host_consensus_corrects_pages_with_short_articles(spark):
    articles = [prose(i, 8 if i < 3 else 200) for i in range(20)]
    layouts = ["c1"] * 15 + ["c3"] * 5
    htmls = [
        make_non_semantic_page(i, articles[i], prose(99, 60), layouts[i])
        for i in range(20)
    ]
    assert extract_single_page_text(htmls[0]) != articles[0]
    pages_df = create_pages_df(
        spark, [(i, f"https://News.example/{i}", html) for i, html in enumerate(htmls)]
    )
    votes_by_path = {
        row["path"]: row["votes"]
        for row in collect_rows(find_consensus_paths(pages_df))
    }
    assert votes_by_path == {
        "body>div.wrap>div.c1.item#": 12,
        "body>div.wrap>div.c3.item#": 5,
    }

    other_host_df = create_pages_df(spark, [(20, "https://other.example/", htmls[0])])
    actual = by_id(extract_main_text(pages_df.union(other_host_df)), "page_id")
    assert [actual[i]["text"] for i in range(21)] == [
        *articles,
        extract_single_page_text(htmls[0]),
    ]


def test_host_consensus_corrects_short_articles_across_many_layouts(spark):
    articles = [prose(i, 8 if i < 50 else 200) for i in range(200)]
    htmls = [
        make_non_semantic_page(i, articles[i], prose(999, 60), f"skin{i % 50}")
        for i in range(200)
    ]
    pages_df = create_pages_df(
        spark, [(i, f"https://blogs.example/{i}", html) for i, html in enumerate(htmls)]
    )
    actual = by_id(extract_main_text(pages_df), "page_id")
    assert [actual[i]["text"] for i in range(200)] == articles
    assert find_consensus_paths(pages_df).count() == 50


def test_extracts_all_containers_matching_consensus_path(spark):
    first, second = prose(1, 200), prose(2, 10)
    html = f'<div class="text"><p>{first}</div><div class="text"><p>{second}</div>'
    actual = collect_rows(
        extract_main_text(
            create_pages_df(spark, [(i, "http://a.example/", html) for i in range(2)])
        )
    )
    assert (
        extract_single_page_text(html) == first
        and [row["text"] for row in actual] == [f"{first}\n\n{second}"] * 2
    )


def test_consensus_path_does_not_affect_other_layouts(spark):
    layouts = ['<div class="a"><p>{}</div>'] * 5 + [
        '<div class="a"></div><div class="b"><p>{}</div>'
    ] * 2
    layouts += ["<div><p>{}</div>"] * 3 + ["<div>Motto</div><section><p>{}</section>"]
    rows = [
        (i, "http://a.example/", layout.format(prose(i, 50)))
        for i, layout in enumerate(layouts)
    ]
    actual = by_id(extract_main_text(create_pages_df(spark, rows)), "page_id")
    assert all(actual[i]["text"] == prose(i, 50) for i in range(len(rows)))


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(seed, 20) for seed in range(10_000)]
    url = "http://a.example/"
    rows = [
        (1, url, None, ""),
        (2, url, "", ""),
        (3, None, "<p>No address", "No address"),
        (None, url, "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        *[(5, url, "<article>Twice", "Twice")] * 2,
        (6, url, "<div>Beside an empty article</div><article></article>", ""),
    ]
    pages_df = create_pages_df(spark, [row[:3] for row in rows])
    assert_rows(
        extract_main_text(pages_df),
        [dict(zip(["page_id", "url", "html", "text"], row)) for row in rows],
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
