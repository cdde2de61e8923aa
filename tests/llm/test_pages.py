"""Tests for main-text extraction and URL rules.

All sites, pages and reader comments are synthetic, and some are intentionally malformed.
"""

import html
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import table_to_tuples
from tierforge.llm import html_extraction, queries
from tierforge.llm.html_extraction import (
    ClassMember,
    find_template_violations,
    extract_main_text,
    main_text,
)
from tierforge.llm.markup import parse_page
from tierforge.llm.url_filter import ALLOW, BLOCK, Automaton, Rule, apply_url_rules
from tierforge.session import create_local_df

PAGES_SCHEMA = "url string, html string, expected string"


def unmarked_page(draw, number):
    """Build a (url, html, expected text) row for a page without semantic markup.

    Its notice, advert and comments can only be distinguished from the article by comparing pages of the same site.
    """
    title = generate_text(draw, 5)
    paragraphs = [
        generate_text(draw, draw.randint(3, 150)) for _ in range(draw.randint(1, 5))
    ]
    body = "".join(f"<p>{text}" for text in paragraphs)
    comment_template = "<div class=e><div class=f>{}</div><p>{}</p></div>"
    comments = [
        comment_template.format(generate_text(draw, 2), generate_text(draw, 90))
        for _ in range(number % 9)
    ]
    source = (
        f"<html><body><div class=a><a href=/>Home</a> <a href=/x>{generate_text(draw, 1)}</a></div><h1>Our site</h1>"
        f"<div class=b>{generate_text(draw, 8)}</div><div class=c><h2>{title}</h2>{body}<p>Sign up for our letter.</div>"
        f"<div class=d>{''.join(comments)}</div><div class=g>{'All rights are reserved. ' * 40}</div></body></html>"
    )
    return f"https://Plain.test/{number}", source, "\n".join([title, *paragraphs])


def table_page(draw, number):
    lines = [generate_text(draw, 40), generate_text(draw, 30)]
    cells = f"<td class=l>Weather: {generate_text(draw, 2)}<td class=m>{'<br>'.join(lines)}<br>Print this page"
    return (
        f"http://old.test/{number}",
        f"<table><tr><td>Old News<tr>{cells}</table>",
        "\n".join(lines),
    )


@pytest.mark.parametrize(
    "broadcast_tokens", [500_000, 0], ids=["templates broadcast", "templates joined"]
)
def test_templates_separate_articles_from_boilerplate(
    spark, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr(html_extraction, "BROADCAST_TOKENS", broadcast_tokens)
    monkeypatch.setattr(html_extraction, "_PAGES_PER_LANE", 10)
    rng = random.Random(1)
    pages = [
        make_page(rng, number)
        for make_page in (unmarked_page, table_page)
        for number in range(30)
    ]
    article = generate_text(rng, 50)
    long_text = generate_text(rng, 100_000)
    pages += [
        (
            f"http://copy.test/{n}",
            f"<div><h1>Copy</h1><p>{article}</p></div>",
            f"Copy\n{article}",
        )
        for n in range(5)
    ]
    pages += [pages[0], (None, None, ""), ("no host", "", ""), (None, "bare", "bare")]
    pages += [("http://one.test", f"<p>{long_text}", long_text)]
    rows = extract_main_text(
        with_clashing_columns(create_local_df(spark, pages, PAGES_SCHEMA))
    ).collect()
    assert [row.text for row in rows] == [row.expected for row in rows]
    assert Counter(row[:3] for row in rows) == Counter(
        pages
    ) and clashing_columns_preserved(rows)
    assert all(
        main_text(parse_page(source), {}) != expected
        for _, source, expected in pages[:60]
    )


def test_learns_template_for_rare_layout_and_keeps_rare_duplicated_article(spark):
    rng = random.Random(3)
    pages = [unmarked_page(rng, number) for number in range(100)]
    pages += [
        (f"https://plain.test/old/{number}", *table_page(rng, number)[1:])
        for number in range(3)
    ]
    url, source, expected = unmarked_page(rng, 0)
    source_with_quote = source.replace(
        "<p>Sign up", "<blockquote>Quoted</blockquote><p>Sign up"
    )
    pages += [
        (f"{url}?copy={number}", source_with_quote, f"{expected}\nQuoted")
        for number in range(3)
    ]
    rows = extract_main_text(create_local_df(spark, pages, PAGES_SCHEMA)).collect()
    assert len(rows) == len(pages) and [row.text for row in rows] == [
        row.expected for row in rows
    ]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n <b>c</b>d < e<br>f</P>",
            "a &lt; b é cd < e\nf",
        ),
        (
            '<script>s="</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}</style><title>no',
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>By me</header><p>Text",
            "Title\nText",
        ),
        (
            "<header><h1>Site</h1></header><div><div class=post-header><h1>Title</h1></div><p>Text",
            "Title\nText",
        ),
        ("<body><header><h1>Site</h1></header><p>Text", "Text"),
        (
            "<main><p>One <span class='ad-box'>buy</span><aside>no</aside><p hidden>no<ul><li>x<li>y</ul>",
            "One\nx\ny",
        ),
        (
            "<div class='has-sidebar'><p>Text</p><div id=cookieNotice>no</div><form>no</form></div>",
            "Text",
        ),
        (
            "<article><p>Text</p><section class=comments><article><p>no</article></section></article>",
            "Text",
        ),
        ("<article><h1></h1></article><footer>no</footer>", ""),
        ("<div>" * 5000 + "deep" + "</span>" * 50, "deep"),
    ],
    ids="references raw_text headers headline masthead furniture names comments empty_article deep".split(),
)
def test_main_text_without_template(source, expected):
    assert main_text(parse_page(source), {}) == expected


@pytest.mark.parametrize("unclosed", ["<div>", "<b>", "<font>"])
def test_removes_boilerplate_at_any_nesting_depth(unclosed):
    boilerplate = "<nav>no</nav><aside>no</aside><div class=advert><div>no</div>no</div><footer>no</footer>"
    source = (
        f"{unclosed * 5000}<p>One</p>{'</table></i>' * 5000}{boilerplate}<p>Two</p>"
    )
    assert main_text(parse_page(source), {}) == "One\nTwo"


def test_template_classes_must_be_ordered_and_nested():
    a, b, c, x, y, slot = range(0, 12, 2)
    outer_class = {
        token: ClassMember(1, pos, 3, 50, 0, 0) for pos, token in enumerate([a, b, c])
    }
    template = outer_class | {
        token: ClassMember(2, pos, 2, 20, 1, 0) for pos, token in enumerate([x, y])
    }
    assert (
        find_template_violations([a, slot, x, y, x, slot, y, b, c], template) == set()
    )
    assert all(
        find_template_violations(page, template) == {2}
        for page in ([a, x, b, y, c], [x, a, y, b, c], [a, y, x, b, c])
    )
    assert find_template_violations([a, c, b, x, y], template) == {1}


def test_extracts_articles_from_full_table(spark, data_root):
    sf_dir, expected = str(data_root / "sf0.1"), []
    for page_id, url, source in table_to_tuples(
        queries.read_table(spark, sf_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(table_to_tuples(queries.page_texts(spark, sf_dir))) == sorted(
        expected
    )


def test_empty_tables(spark):
    assert extract_main_text(create_local_df(spark, [], PAGES_SCHEMA)).collect() == []
    assert (
        apply_url_rules(
            create_local_df(spark, [], PAGES_SCHEMA), [queries.SITE_RULES]
        ).collect()
        == []
    )


def test_automaton_matches_regex_on_large_rule_set():
    rng = random.Random(2)

    def random_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def glob_to_regex(glob, wildcard):
        return "".join(
            {"*": f"{wildcard}*", "?": wildcard}.get(character, re.escape(character))
            for character in glob
        )

    rules = [
        Rule(BLOCK, random_string("aabb.*?", 4, 7), "/" + random_string("ab/*?", 2, 4))
        for _ in range(120)
    ]
    patterns = [
        f"[^/]*\\.{glob_to_regex(rule.host, '[^/]')}/{glob_to_regex(rule.path, '.')}"
        for rule in rules
    ]
    urls = [
        f".{random_string('ab.', 0, 8)}//{random_string('ab/', 0, 6)}"
        for _ in range(2000)
    ]
    expected = [
        next((i for i, pattern in enumerate(patterns) if re.match(pattern, url)), -1)
        for url in urls
    ]
    assert (
        Automaton(rules).first_match([url.encode() for url in urls]).tolist()
        == expected
    )
    assert len(set(expected)) > 30


def test_longest_rule_in_first_matching_tier_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.com/en/x?a=/b#c": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "a://É.org/x.net/es/://net/es/": ("É.org", "/x.net/es/://net/es/", None, ALLOW),
        f"://{'a' * 5000}.net/es/\n": (f"{'a' * 5000}.net", "/es/\n", "net/es/", BLOCK),
        "http://my-casino.org": ("my-casino.org", "", "*casino*", BLOCK),
        "http://my-casino.com/": ("my-casino.com", "/", "com/", ALLOW),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, ALLOW)),
    }
    input_df = with_clashing_columns(
        create_local_df(
            spark, [(url, 1) for url in expected] * 2, "url string, host int"
        )
    )
    rows = apply_url_rules(
        input_df, [queries.SITE_RULES, queries.KEYWORD_RULES]
    ).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        expected.values()
    ) * 2
    assert clashing_columns_preserved(rows)
    assert {
        row.verdict for row in apply_url_rules(input_df, [], default=BLOCK).collect()
    } == {BLOCK}
