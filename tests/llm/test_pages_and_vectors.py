"""Page text, URL lists and top-k search on small made-up rows."""

from __future__ import annotations

import contextlib
import io
import random
import tracemalloc
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuvee.llm.pages import frequent_runs, main_text, page_blocks, suffix_array
from cuvee.llm.topk import SortedLists, scaled, top_inner_products
from cuvee.llm.url_lists import filter_captures

ARTICLE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var t="</p><article>x";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div>
<div class="with-ads"><main><article><h1>A&nbsp;title</h1><p><b>One
  two &lt;3<br>three<p>Four<!-- no --><div class="share-buttons">Share</div><form>Mail <input></form><aside>Also</aside>
<p data-x="a>b">Five</p></article><section id="comments"><article class="comment">First!</article></section></main></div>
<footer>&copy; us</footer></body></html>"""


def test_marked_article_without_its_surroundings():
    assert page_blocks(ARTICLE) == (["A title", "One two <3 three", "Four", "Five"], True)
    assert page_blocks("") == ([], False)
    assert page_blocks("plain < text & more <p>next <b unclosed") == (["plain < text & more", "next <b unclosed"], False)


def test_text_within_forms_and_unclosed_menus_stays():
    form = '<body><form id="aspnetForm"><input type="hidden">{}<p>Mail <input></p><label>Name</label><select><option>A</select></form>'
    assert page_blocks(form.format("<nav>Menu</nav><main><p>One</p></main>")) == (["One"], True)
    assert page_blocks(form.format("<nav>Menu</nav><div>One</div>")) == (["One", "Mail"], False)
    assert page_blocks("<nav class='menu'><a>Menu</a><article>One<p>Two</article><footer>Us</footer>") == (["One", "Two"], True)
    assert page_blocks("<nav>Menu<div>One</div><footer>Us</footer>") == (["Menu", "One"], False)
    assert page_blocks("<nav>Menu<article>One</article></nav>") == (["One"], True)
    assert page_blocks("<article>One<aside><article>Other</article></aside></article>") == (["One"], True)
    assert page_blocks("<head><title>T</title><body><article>One</article>") == (["One"], True)


def test_forms_go_as_a_whole():
    form = "<form><h3>Newsletter</h3><p>Subscribe today to our many letters about wine</p><input></form>"
    assert page_blocks(f"<article><p>One</p>{form}</article>") == (["One"], True)
    assert page_blocks(f"<p>{'One ' * 30}</p>{form}") == ([("One " * 30).strip()], False)
    assert page_blocks(f"<main>{form}</main>") == (["Newsletter", "Subscribe today to our many letters about wine"], True)
    assert page_blocks("<article>One<form>Two<p>Three</article>") == (["One", "Two", "Three"], True)


def test_article_sections_stay_whatever_their_names():
    for name in ("social-history", "search-engines", "discussion", "cookie-recipes", "menuOfTheDay"):
        assert page_blocks(f'<main><p>One</p><section class="{name}">Two</section></main>') == (["One", "Two"], True)
        assert page_blocks(f'<main><div id="{name}">Two</div></main>') == (["Two"], True)
    for name in ("share-buttons", "newsletterSignup", "related-articles", "text comments", "ad"):
        assert page_blocks(f'<main><p>One</p><section class="{name}">Two</section></main>') == (["One"], True)


def test_repeated_runs_go_where_no_article_is_marked(spark):
    menu = "home news wine cellar tasting notes contact imprint help terms privacy jobs press"
    texts = {i: " ".join(f"w{i}x{k}" for k in range(30)) for i in range(4)}
    pages = [(i, f"https://a.example/{i}", f"<div>{menu}</div><p>{t}</p><div>{menu}</div>") for i, t in texts.items()]
    pages += [(10, "https://a.example/copy", pages[0][2]), (11, "https://b.example/", pages[1][2])]
    pages += [(12, None, None), (13, "x", ""), (14, "https://a.example/m", ARTICLE)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))
    rows = {r["page_id"]: r for r in main_text(frame).collect()}
    assert len(rows) == len(pages)
    for i, text in {**texts, 10: texts[0]}.items():
        assert rows[i]["text"] == text and rows[i]["n_chars"] == len(text)
    assert rows[11]["text"] == f"{menu}\n{texts[1]}\n{menu}"  # nothing repeats on this host's only page
    assert rows[12]["text"] == rows[13]["text"] == "" and rows[14]["text"].startswith("A title\n")
    assert main_text(frame.limit(0)).count() == 0


def test_near_copies_and_quotes_are_no_boilerplate(spark):
    menu = "home news wine cellar tasting notes contact imprint help terms privacy jobs press"

    def words(name: str, count: int) -> str:
        return " ".join(f"{name}{k}" for k in range(count))

    quote, article = words("q", 20), words("a", 60)
    texts = {i: words(f"w{i}x", 40) for i in range(5)}
    texts |= {5: f"{texts[0]} {quote}", 6: f"{words('v', 40)} {quote}"}
    texts |= {i: f"{article} advert {i}" for i in (7, 8, 9)}
    pages = [(i, f"https://a.example/{i}", f"<div>{menu}</div><p>{t}</p>") for i, t in texts.items()]
    pages += [(20 + i, f"https://few.example/{i}", f"<p>{article} advert {i}</p>") for i in range(4)]
    rows = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows == texts | {20 + i: f"{article} advert {i}" for i in range(4)}


def test_suffix_array_equals_sorted_suffixes():
    pick = random.Random(3)
    for size, letters in ((1, 1), (40, 1), (300, 2), (300, 50)):
        codes = [pick.randrange(letters) for _ in range(size)] * 2
        assert suffix_array(np.array(codes)).tolist() == sorted(range(len(codes)), key=lambda i: codes[i:])


def test_frequent_runs_equal_counted_runs():
    pick = random.Random(4)
    texts = list({" ".join(pick.choices("abc", k=pick.randint(0, 30))) for _ in range(12)})
    for least in (1, 2, 6):
        held = {}
        for text in texts:
            words = text.split()
            for i in range(len(words) - 2):
                held.setdefault(tuple(words[i : i + 3]), set()).add(text)
        assert len(set(frequent_runs(texts, 3, least))) == sum(len(h) >= least for h in held.values())


@pytest.mark.parametrize("part_chars", [2_000_000, 9_000])
def test_repeated_notices_go_from_marked_articles_too(spark, part_chars):
    notice = "this text is free for members of our wine club only please join today"
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(200)]
    pages = [(i, f"https://a.example/{i}", f"<article><p>{t}</p><p>{notice}</p></article>") for i, t in enumerate(texts)]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string"), part_chars=part_chars).collect()
    assert {r["page_id"]: r["text"] for r in rows} == dict(enumerate(texts))


def test_sorted_lists_stop_early_and_find_the_best():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-4, 5, (700, 5))
    ids = rng.permutation(700).astype(np.int64)
    lists = SortedLists(ids, vectors)
    for query in [*vectors[:40], np.zeros(5, dtype=np.int64)]:
        scores = vectors @ query
        best = np.lexsort((ids, -scores))[:10]
        found, values = lists.best(query, 10)
        assert found.tolist() == ids[best].tolist() and values.tolist() == scores[best].tolist()


def test_a_search_copies_no_vectors():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-500, 500, (4000, 64))
    lists = SortedLists(np.arange(4000), vectors)
    tracemalloc.start()
    try:
        lists.best(vectors[0], 10, without=0)
        assert tracemalloc.get_traced_memory()[1] < vectors.nbytes / 4
    finally:
        tracemalloc.stop()


def test_a_search_ends_at_the_bound():
    vectors = np.random.default_rng(4).integers(-3, 4, (5000, 8))
    vectors[::500] *= 100
    lists = SortedLists(np.arange(5000), vectors)
    lists.vectors[1000:] = vectors[500] * 1000  # these would win if they were read
    found, _ = lists.best(vectors[500], 3)
    assert set(found.tolist()) <= set(range(0, 5000, 500))


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_top_inner_products_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=6).round(2).tolist() for i in range(150)}
    vectors[3] = vectors[4]
    odd = [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, vectors[1]), (300, [])]
    rows = spark.createDataFrame([*vectors.items(), *odd, (5, vectors[5])], "id long, v array<double>")
    rows = rows.select("id", scaled(F.col("v"), 1024).alias("vector"), F.lit(0).alias("score"))
    found = top_inner_products(rows, F.col("id") % 25 == 0, 10, block_rows, query_rows=4)
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors.items()}
    wanted = []
    for q in range(0, 150, 25):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        wanted += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == wanted
    assert top_inner_products(rows.limit(0), F.col("id") == 0).count() == 0


def test_scores_too_large_for_doubles_stay_exact(spark):
    vectors = {i: [2**30 + i, 2**29 - i % 3] for i in range(40)}
    rows = spark.createDataFrame([*vectors.items()], "id long, vector array<long>")
    found = top_inner_products(rows, F.col("id") == 7, k=5).collect()
    scores = {i: sum(a * b for a, b in zip(v, vectors[7], strict=True)) for i, v in vectors.items() if i != 7}
    best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(n, i, scores[i]) for n, i in enumerate(best, 1)]


def test_queries_and_vectors_come_from_one_scan(spark):
    rows = spark.range(30).select("id", F.array("id", F.col("id") % 7).alias("vector"))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        top_inner_products(rows, F.col("id") % 10 == 0).explain()
    assert plan.getvalue().count("Range (") == 1


def test_captures_are_judged_by_the_list_at_their_time(spark):
    def day(month: int, number: int = 1) -> datetime:
        return datetime(2025, month, number)

    changes = [
        ("ads", "Example.org", day(1), True),
        ("ads", "example.org", day(2), True),
        ("ads", "example.org", day(3), False),
        ("ads", "example.org", day(6), True),
        ("bad", "a.example.org/x/", day(1), True),
        ("bad", "other.org", day(4), False),
        (None, "example.org", day(1), True),
        ("bad", None, day(1), True),
        ("bad", "deep.org/1/2/3/4/5/6/7/8//9/10", day(1), True),
        ("bad", "[2001:DB8::1]", day(1), True),
    ]
    captures = [
        (1, "https://example.org/", day(2, 5)),
        (2, "https://example.org/", day(3)),
        (3, "http://u@A.example.org:80/x/y?q=1", day(4)),
        (4, "http://a.example.org/xy", day(4)),
        (5, "http://a.example.org/x", day(7)),
        (6, "http://notexample.org", day(7)),
        (7, None, day(7)),
        (8, "https://example.org/", None),
        (1, "https://example.org/", day(2, 5)),
        (None, "https://other.org/", day(5)),
        (9, "https://deep.org/1/2/3/4/5/6/7/8/9/10/11", day(5)),
        (10, "https://deep.org/1/2/3/4/5/6/7/8/9", day(5)),
        (11, "http://[2001:db8::1]:8080/x", day(5)),
        (12, "http://[2001:db8::2]/", day(5)),
    ]
    frame = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp").withColumn("entry", F.lit(1))
    lists = spark.createDataFrame(changes, "list string, entry string, changed_at timestamp, listed boolean")
    rows = filter_captures(frame, lists).collect()
    assert len(rows) == len(captures)
    found = {r["page_id"]: (r["list"], r["entry"]) for r in rows if not r["allowed"]}
    assert found == {
        1: ("ads", "example.org"),
        3: ("bad", "a.example.org/x"),
        5: ("bad", "a.example.org/x"),
        9: ("bad", "deep.org/1/2/3/4/5/6/7/8/9/10"),
        11: ("bad", "[2001:db8::1]"),
    }
    assert filter_captures(frame.limit(0), lists).count() == 0
    assert filter_captures(frame, lists.limit(0)).where("allowed").count() == len(captures)


def plain_verdict(url: str, moment: datetime, changes: list[tuple]) -> tuple | None:
    """The entry that blocks a capture, found by replaying all changes up to its time."""
    host, *path = [p for p in url.removeprefix("https://").split("/") if p]
    since = {}
    for name, entry, changed_at, listed in sorted(changes, key=lambda c: (c[2], not c[3])):
        if changed_at <= moment:
            if listed:
                since.setdefault((name, entry), changed_at)
            else:
                since.pop((name, entry), None)
    hits = []
    for (name, entry), begin in since.items():
        top, *parts = entry.split("/")
        if (host == top and path[: len(parts)] == parts) or (not parts and host.endswith("." + top)):
            hits.append((-len(entry), name, entry, begin))
    return min(hits)[1:] if hits else None


def test_captures_equal_replayed_lists(spark):
    pick = random.Random(8)

    def address(labels: int, parts: int) -> str:
        return "/".join([".".join(pick.choices("ab", k=labels)), *pick.choices("xy", k=parts)])

    def moment() -> datetime:
        return datetime(2025, pick.randint(1, 12), pick.choice([1, 15]))

    # Some depths are left out of the lists, hosts of three labels for one.
    entries = [address(n, 0) for n in (1, 2, 2, 4, 4)] + [address(n, p) for n in (2, 3, 3) for p in (1, 3)]
    changes = [(pick.choice(["ads", "bad"]), pick.choice(entries), moment(), pick.random() < 0.6) for _ in range(60)]
    captures = [(i, "https://" + address(pick.randint(1, 5), pick.randint(0, 4)), moment()) for i in range(400)]
    rows = filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list string, entry string, changed_at timestamp, listed boolean"),
    ).collect()
    found = {r["page_id"]: None if r["allowed"] else (r["list"], r["entry"], r["since"]) for r in rows}
    wanted = {i: plain_verdict(url, at, changes) for i, url, at in captures}
    assert found == wanted
    assert 50 < sum(w is not None for w in wanted.values()) < 350
