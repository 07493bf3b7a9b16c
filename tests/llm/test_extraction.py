"""Round-trip tests for wrapper induction and article extraction on synthetic sites."""

import random
from functools import partial, reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyport.llm import extraction, frames, wrappers
from tallyport.llm.extraction import extract_articles, infer_wrappers
from tallyport.llm.main_text import extract_main_text
from tallyport.sources.memory import from_rows
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.rows import bag, make_bag

COOKIE_NOTICE = f"We use cookies. {generate_text(0, 150)}"
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{advert}</aside><footer>Tags</footer>
        </article><section id=comments>{comments}</section></main><footer>{advert}</footer>""",
    "named": """<div class="page has-sidebar"><div id=topMenu>{menu}</div>
        <div class=cookie-notice><p>{notice}</div><div class=post><h1>{title}</h1>
        <div class=post-body>{body}<div class="ad slot7">{advert}</div></div></div>
        <div class=comment-list>{comments}</div><div class=sidebar><p>{advert}</div></div>""",
    "obscure": """<div class=a>{menu}</div><div class=b><p>{notice}</p></div><div class=c>
        <h1>{title}</h1>{body}<div class=d>Follow us for more</div><div class=e>{comments}</div>
        </div><div class=f>{advert}</div>""",
    "nameless": """<div>{menu}</div>{maybe}<div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div><p>{notice}</p></div>""",
    "table": """<table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h2>{title}</h2>{body}
        <td>{advert}<tr><td>Imprint</table>""",
    "appended": """<div><h1>Site</h1></div><div class="main no-sidebar"><h2>{title}</h2>{body}
        <div><h3>Read on</h3>{menu}</div><div class=e><h3>Responses</h3>{comments}</div></div>""",
    "flat": "{menu}<div>{advert}</div><h1>{title}</h1>{body}<p>{notice}</p><div>{advert}</div>",
    "form": """<form><div class=menu>{menu}</div><div><h1>{title}</h1>{body}</div>
        <label>Search</label><input name=q><button>Go</button></form>""",
}
HTML_FRAGMENTS = [
    *(
        f"<{end}{tag}>"
        for tag in "div p h1 li td article nav button".split()
        for end in ("", "/")
    ),
    *(
        "word",
        "word",
        " other ",
        "<a href=x>",
        "<br>",
        "<div id=a>",
        "<!--",
        "<",
        "&#0;",
    ),
]
COMMENT_TEMPLATES = {
    "appended": "<div class=k><span>{}</span><p>{}</p></div>",
    "nameless": "<article><h4>{}</h4><p>{}</p></article>",
}


def generate_page(layout, seed):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(seed)

    def random_text(max_words):
        return generate_text(
            rng.randrange(10**6), rng.randint(max_words // 4 + 1, max_words)
        )

    templates = ["<p>{}</p>"] * 4 + [
        "<p><b>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<pre>{}</pre>",
    ]
    title = random_text(6)
    blocks = [random_text(60) for _ in range(rng.randint(1, 7))]
    format_comment = COMMENT_TEMPLATES.get(
        layout, "<div class=k><div class=u>{}</div><p>{}</p></div>"
    ).format
    html = LAYOUTS[layout].format(
        title=title,
        body=f"<p>{blocks[0]}"
        + "".join(rng.choice(templates).format(b) for b in blocks[1:]),
        menu=f"<ul>{''.join(f'<li><a href=/>{random_text(2)}</a>' for _ in range(5))}</ul>",
        comments="".join(
            format_comment(random_text(2), random_text(80))
            for _ in range(rng.randint(0, 6))
        ),
        maybe=rng.choice(["", f"<div>{random_text(10)}</div>"]),
        advert=random_text(12),
        notice=COOKIE_NOTICE,
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n\n".join(
        [title, *blocks]
    )


def induce_wrapper(*pages):
    return wrappers.loads(
        wrappers.dumps(reduce(wrappers.unify, map(wrappers.wrapper_of, pages)))
    )


def create_pages_df(spark, rows):
    return from_rows(spark, rows, "url string, html string, expected string").coalesce(
        3
    )


def test_mismatches_generalize_to_text_optional_and_repeated_nodes():
    first = "<h1>One</h1><div id=a>Hello</div><div id=b>x</div>"
    second = "<h1>Two</h1><div id=a>Hello</div><div id=b>y</div><div id=b>z</div><nav>New</nav>"
    assert str(induce_wrapper(first, second)) == (
        "<body> <h1> #text </h1> <div a> #const </div> (<div b> #text </div>)+ "
        "(<nav !> #const </nav>)? </body>"
    )


def test_repeated_sequence_generalizes_to_group():
    wrapper = induce_wrapper(
        "<div id=q>a</div><div id=r>b</div><div id=q>c</div><div id=r>d</div>"
    )
    assert (
        str(wrapper) == "<body> (<div q> #const </div> <div r> #const </div>)+ </body>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_articles_from_unseen_pages(layout):
    wrapper = induce_wrapper(*(generate_page(layout, seed)[0] for seed in range(20)))
    for seed in range(60):
        html, article = generate_page(layout, seed)
        assert extract_main_text(html, wrapper) == article


@pytest.mark.parametrize("notices", [1, 100])
@pytest.mark.parametrize("long_page", [0, 10, 19])
def test_excludes_site_notices_when_one_page_is_very_long(long_page, notices):
    notice = "<p>".join(f"{COOKIE_NOTICE} {n}" for n in range(notices))
    articles = [
        [
            f"Title {n}",
            *(
                generate_text(1000 * n + k, 30)
                for k in range(200 if n == long_page else 3)
            ),
        ]
        for n in range(20)
    ]
    render_page = partial(
        LAYOUTS["flat"].format, menu="", advert="Buy now", notice=notice
    )
    pages = [
        render_page(title=title, body=f"<p>{'<p>'.join(body)}")
        for title, *body in articles
    ]
    wrapper = induce_wrapper(*pages)
    assert [
        extract_main_text(html, wrapper).split("\n\n") for html in pages
    ] == articles


@pytest.mark.parametrize("layout", ["semantic", "named", "form"])
def test_extracts_from_descriptive_markup_without_wrapper(layout):
    for seed in range(20):
        html, article = generate_page(layout, seed)
        assert extract_main_text(html) == article


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text", "just text"),
        ("<p>a &amp;lt; b&nbsp;&#x1d433;\n c < d", "a &lt; b \U0001d433 c < d"),
        ("<p>un<i>broken</i><br>line<br> <br>next", "unbroken line\n\nnext"),
        (
            "<P title='a>b'>x<script>'</p>'</script><!-- <p>no --><style>p{}</style>y</div>",
            "xy",
        ),
        ("<p>seen<span hidden>not</span><p style='display: none'>nor this", "seen"),
        (
            "<p>see <a href=/>this</a> here<p>cut off <a href='",
            "see this here\n\ncut off",
        ),
        (
            "<article><p>twice<p>twice<table><tr><td>a<td>b</table>",
            "twice\n\ntwice\n\na\n\nb",
        ),
        ("<div><h1>a</h1><p>b<div><p>long part</div><p>c", "a\n\nb\n\nlong part\n\nc"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_parses_malformed_html_like_a_browser(html, text):
    assert extract_main_text(html) == text


ARTICLE_HTML = "<h2>Title</h2><p>First words.</p><p>More words.</p>"


@pytest.mark.parametrize(
    "frame",
    [
        "<div class='content sidebar-right'>{}</div><div class=sidebar-right><p>Aside</div>",
        "<article class='post comments-open'>{}</article>",
        "<div class='wrap layout-sidebar'><article>{}</article><aside>Aside</aside></div>",
        "<head><script src='a.js'/></head>{}<script>late()</script>",
        "<article><iframe src=x />{}<script src=//host/>unseen()</script></article>",
        "<article>{}<div role=alert>Expired</div><div role=Dialog><p>Sign in</div></article>",
        "<article>{}<p style='DISPLAY: NONE'>no<p style='visibility:hidden'>no</article>",
    ],
)
def test_surrounding_markup_does_not_affect_extracted_text(frame):
    assert (
        extract_main_text(frame.format(ARTICLE_HTML))
        == "Title\n\nFirst words.\n\nMore words."
    )


@pytest.mark.parametrize("depth", [60, 5000])
@pytest.mark.parametrize(
    "frame",
    [
        "{divs}{story}<aside>Aside</aside><div class=ad>Buy</div><footer>Imprint</footer>",
        "{divs}<article>{story}<div id=comments>{divs}Well said</article><p>Imprint",
        "{divs}<aside>{divs}Aside</aside>{story}",
        "{divs}<article><button>{divs}Go</button>{story}</article>",
        "{sidebars}<main>{story}{sidebars}Aside</main>",
    ],
)
def test_removes_boilerplate_at_any_nesting_depth(frame, depth):
    html = frame.format(
        story=ARTICLE_HTML, divs="<div>" * depth, sidebars="<div class=sidebar>" * depth
    )
    for wrapper in (None, induce_wrapper(html, html)):
        assert (
            extract_main_text(html, wrapper) == "Title\n\nFirst words.\n\nMore words."
        )


def test_keeps_linked_list_items_except_in_menus():
    linked_item = "<li><a href=/>linked</a>"
    assert (
        extract_main_text(f"<article><p>a<ul>{linked_item}<li>plain</ul>")
        == "a\n\nlinked\n\nplain"
    )
    assert extract_main_text(f"<article><p>a<ul>{linked_item * 3}</ul>") == "a"


def test_decodes_numeric_character_references_of_any_length():
    assert (
        extract_main_text(f"<p>&#{'1' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};")
        == "\ufffd A \ufffd"
    )


def test_keeps_shared_paragraphs_of_near_duplicate_articles():
    pages = [
        f"<article><h1>Same</h1><p>shared<p>{generate_text(n)}</article>"
        for n in range(9)
    ]
    assert (
        extract_main_text(pages[0], induce_wrapper(*pages))
        == f"Same\n\nshared\n\n{generate_text(0)}"
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_induction_and_extraction_handle_arbitrary_tag_soup(pages):
    wrapper = induce_wrapper(*pages)
    for html in pages:
        assert extract_main_text(html, wrapper).count("word") <= html.count("word")


def test_wrapper_size_is_bounded_when_all_layouts_differ(monkeypatch):
    monkeypatch.setattr(wrappers, "MAX_NODES", 50)
    pages = [
        f"<h1>{n}</h1><div class={generate_text(n, 1)}>{generate_text(n)}</div>"
        for n in range(100)
    ]
    wrapper = wrappers.prune(induce_wrapper(*pages))
    assert (
        len(wrapper.walk()) <= 50
        and extract_main_text(pages[3], wrapper) == f"3\n\n{generate_text(3)}"
    )


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["small", "beyond the size limits"]
)
def test_extracts_articles_for_all_pages_across_hosts(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(extraction, "MAX_OPEN_WRAPPERS", 2)
    rows = [
        (f"https://{site}.example/{n}", *generate_page(site, n))
        for n in range(20)
        for site in LAYOUTS
    ]
    paragraphs = [generate_text(n, 10) for n in range(5000)]
    rows += [("http://COPIES.example:80", *generate_page("named", 1))] * 8 + [
        (None, *generate_page("semantic", 1)),
        ("no url", "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        ("https://flat.example/null", None, ""),
        ("https://flat.example/empty", "", ""),
    ]
    pages_df = add_conflicting_columns(
        create_pages_df(spark, rows), "text host wrapper pages"
    )
    assert bag(extract_articles(pages_df), "url", "text") == bag(
        pages_df, "url", "expected"
    )
    expected_counts = make_bag(
        ("copies.example", 8), *((f"{site}.example", 20) for site in LAYOUTS)
    )
    assert bag(infer_wrappers(pages_df), "host", "pages") == expected_counts


def test_empty_input_returns_no_articles(spark):
    assert extract_articles(create_pages_df(spark, [])).isEmpty()
