"""Wrappers decide what is content, on made-up pages without telling tags or names."""

from __future__ import annotations

import random
import time
from collections import Counter
from itertools import product

from starboard.llm import page_text

RNG = random.Random(17)


def prose(n):
    return " ".join("".join(RNG.choices("aeioulnst", k=5)) for _ in range(n))


def unmarked_page(n):
    """Links, an advert, a title, the text and a footer that all differ from page to page, and a constant banner."""
    links = "".join(f"<li><a href=/{i}>{prose(2)}</a>" for i in range(RNG.randrange(3, 6)))
    title, body = prose(3), [prose(RNG.randrange(20, 60)) for _ in range(RNG.randrange(2, 6))]
    html = (f"<div><ul>{links}</ul></div><div id=slot{n}>{prose(4)}</div><div>The same banner</div><div><h1>{title}</h1></div>"
            f"<div id=post-{n}>{''.join(f'<p>{p}</p>' for p in body)}</div><div>{prose(3)}</div>")
    return html, " ".join([title, *body])


def test_only_the_wrapper_can_tell_the_content(spark):
    pages = [unmarked_page(n) for n in range(40)]
    rows = [(n, f"http://a.example.com/{n}", html) for n, (html, _) in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {n: text for n, (_, text) in enumerate(pages)}
    assert all(page_text.main_text(html, None) != text for html, text in pages)


def test_wrappers_do_not_grow_with_the_pages():
    def merged(n):
        names = [prose(1) for _ in range(n)]
        shared = frozenset(["", "div", *(f"div {name}" for name, pages in Counter(names).items() if pages > 1)])
        start, wrapper = time.perf_counter(), None
        for i, name in enumerate(names):
            page = page_text.parse_page(f"<div id=post-{i}><div class=c{i}x>{i}</div></div><div class={name}>text</div>")
            own = page_text.wrapper_of(page, str(i), shared)
            wrapper = own if wrapper is None else page_text.merge_wrappers(wrapper, own)
        assert sorted(slot[0] for slot in wrapper[3]) == sorted(shared - {""})  # none is lost, none is there twice
        return wrapper, len(shared), time.perf_counter() - start

    small, few, _ = merged(200)
    large, many, seconds = merged(10_000)
    assert len(str(large)) < 2 * len(str(small)) + 100 * (many - few) + 10_000
    assert seconds < 60


def test_rare_regions_are_known_on_hosts_with_many_kinds(spark):
    names = ["".join(pair) for pair in product("abcdefghijklmnop", repeat=2)]

    def page(n):
        own = "".join(chr(97 + int(digit)) for digit in f"{n:04}")
        title, body = prose(3), prose(60)
        notice = f"The lasting words of {names[n % 100]} " * 5
        html = (f"<div class='{names[n % 100]} rare'>{notice}</div><div class=title><h1>{title}</h1></div>"
                f"<div class=text><p>{body}</p></div><div id={own}own>{prose(2)}</div>")
        return html, f"{title} {body}"

    pages = [page(n) for n in range(300)]
    rows = [(n, f"http://a.example.com/{n}", html) for n, (html, _) in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {n: text for n, (_, text) in enumerate(pages)}


def best_match(a, b):
    """The most nodes of two trees ``(label, children)`` with equal roots that can be matched in order."""
    if a[0] != b[0]:
        return 0

    def rows(left, right):
        if not left or not right:
            return 0
        return max(rows(left[1:], right), rows(left, right[1:]), best_match(left[0], right[0]) + rows(left[1:], right[1:]))

    return 1 + rows(a[1], b[1])


def test_tree_matching_equals_trying_all_matches():
    def tree(depth):
        return RNG.choice("xy") if depth < 3 else "r", [tree(depth - 1) for _ in range(RNG.randrange(4) if depth else 0)]

    wrapper = lambda t: [t[0], None, [], [wrapper(c) for c in t[1]]]
    for _ in range(100):
        a, b = tree(3), tree(3)
        assert page_text.match_regions(wrapper(a), wrapper(b))[0] == best_match(a, b)
