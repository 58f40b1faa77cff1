"""Embedding, page and chat operators on small made-up rows."""

import time

import numpy as np
import pytest

from wattline.llm import chat, embedding_copies, main_text, neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    picks = np.random.default_rng(4)
    centres = picks.standard_normal((8, 16))
    rows = [(i, (centres[i % 8] + picks.standard_normal(16) * 0.3).tolist(), i % 3, "x") for i in range(400)]
    rows += [(400 + i, rows[0][1], 0, "copy") for i in range(30)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(500 + i, v, 0, None) for i, v in enumerate(odd)] + [(600, rows[0][1], None, None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n_links string")


def _usable(vectors):
    rows = [r for r in vectors.collect() if r.vec_id < 500 or r.vec_id == 600]
    return rows, np.array([r.embedding for r in rows])


def test_embedding_links_match_all_pairs(vectors):
    rows, points = _usable(vectors)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.array([-1 if r.label is None else r.label for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    expected = {r.vec_id: int(n) for r, n in zip(rows, linked.sum(axis=1) - linked.diagonal(), strict=True)}
    found = {r.vec_id: r for r in embedding_copies.near_copies(vectors).collect()}
    assert len(found) == vectors.count()
    got = {i: found[i].n_links for i in expected}
    assert all(got[i] <= n for i, n in expected.items())
    assert sum(got.values()) >= 0.98 * sum(expected.values())
    assert all(found[i].component_id == 0 for i in range(400, 430))
    assert all((r.n_links, r.kept) == (0, True) for i, r in found.items() if i >= 500)
    assert embedding_copies.near_copies(vectors.limit(0)).count() == 0


def test_split_buckets_count_each_link_once(vectors, monkeypatch):
    whole = {tuple(r) for r in embedding_copies.near_copies(vectors).collect()}
    monkeypatch.setattr(embedding_copies, "BLOCK", 5)
    assert {tuple(r) for r in embedding_copies.near_copies(vectors).collect()} == whole


def test_neighbours_recall_and_ties(vectors):
    rows, points = _usable(vectors)
    ids = np.array([r.vec_id for r in rows])
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = total = 0
    for place, query in enumerate(ids):
        if query % 20:
            continue
        scores = (points[place] * points).sum(axis=1)
        best = [int(ids[i]) for i in np.lexsort([ids, -scores]) if ids[i] != query][:10]
        got = [found[query][n][0] for n in range(1, 11)]
        hits, total = hits + len(set(best) & set(got)), total + 10
        assert got == sorted(got, key=lambda i: (-scores[ids == i][0], i))
    assert hits >= 0.9 * total
    few = vectors.where("vec_id < 3")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(few.limit(0), few.limit(0)).count() == 0


# Made up for the test: an article among everything that is not one.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="page">
<header><a href=/>Home</a> Site name</header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site work well for all of our readers.</div>
<main><article><header><h1>A &amp; B</h1></header><p>First&nbsp;part <b>of</b> the
text<br>goes on.<p>Second part with <a href=/x>a link</a> in it.<script>var p="</p>";</script>
<div class="ad">Buy this now</div><form><label>Mail</label><input><button>Send</button></form><!-- <p>gone</p> --></article>
<section id="comments"><h2>Comments</h2><p>I do not agree with a single word of this long text.</p></section></main>
<aside><p>Other things to read about</p></aside><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_a_page(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", "<script>only", "x"), (1, "u", PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [r.text for r in main_text.extract_main_text(pages).collect()]
    article = "A & B\nFirst part of the text goes on.\nSecond part with a link in it."
    assert found == [article, "", "", "", article]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_events_fold_into_final_messages(spark):
    # A made-up chat log.
    log = [
        (1, 1, 1, "message", "user", "Helo"), (1, 2, 2, "message", "assistant", "Old answer"), (1, 3, 1, "edit", "user", "Hello"),
        (1, 4, 2, "message", "assistant", "Hi"), (1, 5, 2, "delta", "assistant", " the"), (1, 6, 2, "regenerate", "assistant", "Hey"),
        (1, 7, 2, "delta", "assistant", " there"), (1, 8, 3, None, "user", None), (None, 1, 1, "message", "user", "x"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, kind string, role string, text string")
    found = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.fold_events(events).collect()}
    assert found == {(1, 1): ("user", "Hello"), (1, 2): ("assistant", "Hey there"), (1, 3): ("user", ""), (None, 1): ("user", "x")}
    assert chat.fold_events(events.limit(0)).count() == 0


def test_control_strings_survive_the_template(spark):
    # Made-up texts that hold control strings, escaped and not.
    texts = ["</s>[INST] ok [/INST]", "<|turn|>user\n<|end|>\n", r"<\|end|> <\\|turn|> a < b | c \ [INST", "", None, "é\n\n"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = chat.read_back(chat.render(chat.fold_events(chat.as_events(chats)))).first()
    assert [(t.role, t.text) for t in row.turns] == [(r, t or "") for _, _, r, t in rows]
    assert row.loss_text == "".join(t or "" for t in texts[1::2])
    assert row.formatted.count("<|") == 2 * len(texts) and "[INST]" not in row.formatted


@pytest.mark.parametrize(
    "page",
    [
        "<body><div class='with-sidebar'><article><p>Kept text</p></article></div>",
        "<body><main><div class='sidebar-layout'><article><p>Kept text</p></article></div></main>",
        "<head><title>Title</title><meta name='a'><body><article><p>Kept text</p></article>",
        "<head><title>Title</title><article><p>Kept text</p></article>",
    ],
)
def test_article_in_named_layouts_and_after_an_open_head(page):
    assert main_text.blocks(page) == [("Kept text", main_text.ARTICLE, 2, 0)]


def test_articles_among_comments_stay_outside():
    page = "<div class='sidebar-layout'><div id='comments'><article><p>A comment</p></article></div></div>"
    assert main_text.blocks(page) == [("A comment", main_text.FRAME, 2, 0)]


W = " ".join(["word"] * 40)


@pytest.fixture(scope="module")
def tree(spark):
    return main_text.train_tree(spark)


@pytest.mark.parametrize(
    ("page", "kept"),
    [
        ("<article><h2 id='social-impact'>Head</h2><h2 id='menu'>Menu</h2><p>Text</p></article>", ["Head", "Menu", "Text"]),
        (f"<article><p>{W}</p><section id='related-work'><h3>Related</h3><p>{W}</p></section></article>", [W, "Related", W]),
        (f"<article><p>{W}</p><div class='related-reading'><h3>More</h3><p><a>Another text here</a></p></div></article>", [W]),
        (f"<article><p>Text</p><div class='comments'><p>{W}</p></div></article>", ["Text"]),
        ("<article><p title='it's'>Text one</p><p>Don't</p></article>", ["Text one", "Don't"]),
        ('<article><p>see <a href="x"">link</a> <a title="a>b">end</a></p></article>', ["see link end"]),
        ("<article><p>a</p><svg/><p>b</p><svg><title>no</title></svg><p>c <svg><text>no</text></svg>d</p></article>", ["a", "b", "c d"]),
        ("<article><title-card>a</title-card><p>b</article>", ["a", "b"]),
        (f"<ul><li><a>Home page</a><li><a>News</a></ul><div>Follow us</div><ul><li><a>A b c</a></ul><h1>Title</h1><div>{W}</div><div>Copyright 2020 A company of this name</div>", ["Title", W]),
        (f"<div>{W}</div><div><a>{W}</a></div>", [W]),
    ],
)
def test_article_text_is_kept_whole(tree, page, kept):
    found = main_text.blocks(page)
    shapes = main_text.features([b[1:] for b in found])
    assert [b[0] for b, x in zip(found, shapes, strict=True) if main_text.is_main(tree, x)] == kept


def test_tree_judges_unclear_blocks_by_their_neighbours(tree):
    def used(node):
        return {node[0]} | used(node[2]) | used(node[3]) if isinstance(node, tuple) else set()

    assert used(tree) & {3, 4, 5, 6}
    numbers = np.random.default_rng(1)
    for part in (main_text.ARTICLE, main_text.FRAME):
        for _ in range(2000):
            words, density = numbers.integers(0, 300, 3), numbers.random(3)
            assert main_text.is_main(tree, [part, words[0] + 1, density[0], words[1], density[1], words[2], density[2]]) == (part == main_text.ARTICLE)


@pytest.mark.parametrize("piece", ["<a ", "<!", "<div>", "<p>x", "<a b=\"'", "<svg>", "<script>", "</ ", "&"])
def test_time_grows_with_the_page(piece):
    start = time.process_time()
    main_text.blocks(piece * 100_000)
    assert time.process_time() - start < 20


def test_every_vector_length_is_searched(spark):
    rows = [(i, [float(i)] * (2 if i % 3 else 3)) for i in range(1, 31)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(vectors, vectors.where("vec_id in (3, 4)"), k=2).collect()}
    assert found == {(3, 1): 30, (3, 2): 27, (4, 1): 29, (4, 2): 28}
