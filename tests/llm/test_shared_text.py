"""Shared lines, spelling groups and ranked search, each against a plain computation."""

import math
import re
import zlib
from collections import Counter

import pytest

from ledgerwise.llm import lexical_search, line_dedup, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def kept_text(text, frequent):
    lines = (text or "").split("\n")
    return "\n".join(line for line in lines if line.strip(" \t\n\v\f\r").translate(LOWER) not in frequent)


def test_lines_of_many_documents_go_and_others_keep_their_order(spark):
    texts = [f"own line {i}\n  SHARED É line\t\n\nlast {i}\n" for i in range(4)]
    texts += ["shared É Line", "shared é line\nshared é line", "\n\n", "", None, "a\r\nshared É line\r\nb" * 3]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_LINES long")
    found = line_dedup.drop_shared_lines(docs, documents=5)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    frequent = {"shared É line"}
    for r in found.collect():
        text = texts[r.doc_id]
        assert r.text == kept_text(text, frequent)
        assert r.n_lines == len((text or "").split("\n"))
        assert r.n_dropped == r.n_lines - len([x for x in (text or "").split("\n") if kept_text(x, frequent) or not x])


def test_a_line_counts_once_for_each_document(spark):
    rows = [(1, "x\nx\nx"), (1, "x"), (1, "x"), (2, "x\ny"), (None, "x\nz"), (None, "x\nz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Documents 1 and 2, and one without an id whose row is repeated.
    assert {r.text for r in line_dedup.drop_shared_lines(docs, documents=3).collect()} == {"", "y", "z"}
    assert sorted(r.text for r in line_dedup.drop_shared_lines(docs, documents=4).collect()) == sorted(t for _, t in rows)
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_long_text_with_many_shared_lines(spark):
    long = "\n".join(f"line {i % 5000}" if i % 2 else f"only {i}" for i in range(40_000))
    docs = spark.createDataFrame([(0, long)] + [(i, "\n".join(f"line {k}" for k in range(1, 5000, 2))) for i in (1, 2)], "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs, documents=3).collect()}
    assert found[0].text == "\n".join(f"only {i}" for i in range(0, 40_000, 2)) and found[0].n_dropped == 20_000
    assert found[1].text == ""


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected_groups(words):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= 6 and n >= 5}
    near = {w: [u for u in counts if one_edit(w, u)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda u: (-counts[u], u), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_spelling_groups_equal_a_comparison_of_all_words(spark):
    # Made-up words: every edit of a few stems, at both ends and inside, and chains of forms.
    stems = {"station": 700, "stations": 130, "stetions": 25, "stetion": 5, "aaaaaa": 5, "aaaaaaa": 26, "étérnel": 40, "eternel": 6, "short": 90}
    words = [w for w, n in stems.items() for _ in range(n)] + [None] * 9
    for i in range(8):
        for edit in ("station"[:i] + "x" + "station"[i:], "station"[:i] + "ü" + "station"[i + 1:], "station"[:i] + "station"[i + 1:]):
            words += [edit] * (5 + i)
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    assert {tuple(r) for r in spelling.group_spellings(rows).collect()} == expected_groups(words)
    assert spelling.group_spellings(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_spellings(rows, least_letters=5)


def test_signatures_of_words_are_not_broadcast(spark, monkeypatch):
    plans = []
    written = spelling.written_table
    monkeypatch.setattr(spelling, "written_table", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or written(df, name))
    spelling.group_spellings(spark.createDataFrame([("letters",)] * 5 + [("leters",)] * 5, "word string"))
    joins = [line for plan in plans for line in plan.split("\n") if "Join [signature" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_letter_runs_fold_ascii_letters_only(spark):
    docs = spark.createDataFrame([(1, "CafÉ d'Île-2x"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, "cafÉ"), (1, "d"), (1, "Île"), (1, "x")]


def expected_ranking(docs, items, best):
    words = lambda t: [w.translate(LOWER) for w in re.findall("[0-9A-Za-z\u0080-\U0010ffff]+", t or "")]
    terms = [(i, Counter(words(t))) for i, t in docs]
    filled = [c for _, c in terms if c]
    number, length = len(filled), sum(sum(c.values()) for c in filled)
    rows = set()
    for item, text in items:
        scores = []
        for i, c in terms:
            shape = 100 - 75 + (75 * sum(c.values()) * number) // length
            score = 0
            for w in words(text):
                weight = math.floor(1000 * math.log((2 * number + 2) / (2 * sum(w in x for x in filled) + 1)))
                score += weight * ((10**9 * c[w]) // (1000 * c[w] + 8 * shape))
            if score:
                scores.append((-score, i is None, i or 0))
        rows |= {(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:best], 1)}
    return rows


@pytest.mark.parametrize("places", [4, 1024])
def test_ranking_equals_scores_of_all_documents(spark, monkeypatch, places):
    # With 4 places nearly all terms collide, so bounds are loose and the search has to go on.
    word = lambda *key: f"Wört{zlib.crc32(repr(key).encode()) % 40}"
    docs = [(i, " ".join(word(i, k) for k in range(i % 17))) for i in range(300)]
    docs += [(900, docs[33][1]), (901, docs[33][1]), (None, docs[33][1]), (902, None), (903, "?!"), (904, "wört1 " * 5000)]
    items = [(1, "wört1 WÖrt2, wört3"), (2, docs[33][1] + " unheard"), (3, "unheard"), (4, None), (5, "wört7 wört7 wört8")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = lexical_search.rank_documents(table, asked, best=6, places=places)
    assert {tuple(r) for r in found.collect()} == expected_ranking(docs, [i for i in items if i[1]], 6)
    monkeypatch.setattr(lexical_search, "QUERIES", 2)
    assert lexical_search.rank_documents(table, asked, best=6, places=places).exceptAll(found).count() == 0
    assert lexical_search.rank_documents(table.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(table, asked.limit(0)).count() == 0
