"""Web pages, archives and conversations: made-up rows, exact round trips and exhaustive search."""

import hashlib
import random

import pytest

from ledgerwise.llm import chat, warc
from ledgerwise.llm.html_text import extract_main_text, main_text

LONG = "A long paragraph with many words that make up the running text of the article."


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    page = f"""<html><head><title>t</title><style>p{{}}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies, all of them, and you should accept every one of them now.</div>
      <div><h2>T &eacute;&amp;</h2><p>{LONG}<script>x("</p>")</script> End.<p>Ok.<ul><li>one<li>two</ul><p>{LONG}</div>
      <div class="comments"><p>{LONG}</p></div><aside><p>{LONG}</p></aside><form>Mail<input></form><footer>(c)</footer></body></html>"""
    assert main_text(page) == f"T é&\n{LONG} End.\nOk.\none\ntwo\n{LONG}"
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p>a<foo", "x"), (4, "<<<&&", "x")], "page_id long, html string, TEXT string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("a", 1), 4: ("<<<&&", 5)}


@pytest.mark.parametrize("around", [
    '<div class="layout has-sidebar">{}</div>', '<div id="category-social">{}</div>', "<form action=/>{}</form>",
    '<div class="sidebar"><main>{}</main></div>', '<form><div class="no-comments">{}</div></form>'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_inside_a_marked_element(around, tag):
    article = f"<{tag}><h2>Title</h2><p>{LONG}<p>Ok.<p>{LONG}</{tag}>"
    rest = f'<div class="sidebar"><p>{LONG}</div><div class="comments"><p>{LONG}</div><nav>Home</nav>'
    assert main_text(f"<body><nav>Home</nav>{around.format(article + rest)}<footer>(c)</footer></body>") == f"Title\n{LONG}\nOk.\n{LONG}"


def test_named_parts_stay_out_however_long():
    comments = f'<div id="comments" class="comments-area">{f"<div><p>{LONG}</div>" * 9}</div>'
    assert main_text(f"<body><div><p>{LONG}</div>{comments}</body>") == LONG
    assert main_text(f'<body><nav>Home</nav><div class="cookie-notice">{LONG}</div></body>') == ""


@pytest.mark.parametrize("tag", ["article", "div", "section"])
def test_article_that_goes_on_in_a_second_container(tag):
    first, second = "".join(f"<p>{i} {LONG}" for i in range(14)), "".join(f"<p>{i} {LONG}" for i in range(14, 17)) + "<p>End."
    page = f'<body>{"<div><a href=/>Link</a></div>" * 6}<{tag}>{first}</{tag}><div class="ad">Buy this.</div><{tag}>{second}</{tag}><footer>(c)</footer></body>'
    assert main_text(page) == "\n".join([*(f"{i} {LONG}" for i in range(17)), "End."])


@pytest.mark.parametrize("range_bytes", [1 << 20, 300])
def test_archives_round_trip(spark, range_bytes):
    rng = random.Random(1)
    html = [None, "", "short", "short", *["é" * 60] * 5, *[bytes(rng.choices(range(32, 127), k=3000)).decode() for _ in range(20)], "\x1f\x8b\x08" * 200]
    pages = spark.createDataFrame([(i, "http://a/é b\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages), range_bytes=range_bytes).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[i].refers_to == (4 if 4 < i < 9 else None)
        assert got[i].payload is None if 4 < i < 9 else bytes(got[i].payload) == payload


def cheapest(roles, i=0, state=None):
    if i == len(roles):
        return chat.COST["insert"] * len(chat.Repair._closing(state))
    role = roles[i] if roles[i] in chat.ROLES else None
    return min(cost + cheapest(roles, i + 1, to) for to, cost, _, _ in chat.STEPS[state, role])


@pytest.mark.parametrize("pending", [1, 3, 64])
def test_repairs_are_legal_and_cheapest(monkeypatch, pending):
    monkeypatch.setattr(chat, "_PENDING", pending)
    rng = random.Random(pending)
    for _ in range(150):
        roles = [rng.choice(["system", "user", "assistant", None, "tool"]) for _ in range(rng.randint(0, 6))]
        repair, placed = chat.Repair(), []
        for i, role in enumerate(roles):
            placed += repair.add((i, role), role)
        rest, closing = repair.finish()
        cost, state = chat.COST["insert"] * len(closing), None
        for (_, role), new, between, merged in placed + rest:
            for x in () if merged else (*between, new):
                assert x in chat.NEXT[state]
                state = x
            change = 0 if role == new else chat.COST["relabel"] if role in chat.ROLES else chat.UNKNOWN_ROLE
            cost += change + chat.COST["merge"] * merged + chat.COST["insert"] * len(between)
        assert [x[0][0] for x in placed + rest] == list(range(len(roles))) and cost == cheapest(roles)


def test_conversations_render(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "hi <|end|>"), (1, 1, "user", "there"), (1, 2, "assistant", "yes"), (2, 0, "assistant", None), (2, 0, "assistant", None), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    texts = {}
    for r in chat.format_conversations(turns).orderBy("conv_id", "piece").collect():
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.rendered
    assert texts[1] == "<|user|>\nhi < |end|>\nthere<|end|>\n<|assistant|>\nyes<|end|>\n"
    assert all(t.endswith(chat.END) for t in texts.values()) and set(texts) == {None, 1, 2}
    assert chat.format_conversations(turns.limit(0)).count() == 0
