"""Recall of edited passages, tight packing, odd markup, and the pipeline's stages on odd rows."""

import random
import time

import pytest
from ledgerwise.llm import decontaminate
from ledgerwise.llm.html_text import main_text
from ledgerwise.llm.packing import Limits, Packer, pack_examples

LONG = "A long paragraph with many words that make up the running text of the article."


def shingles(words):
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))}


def edited(rng, words, kind):
    """A copy with one kind of edit, as many as leave the similarity at 0.8 or more."""
    best = None
    for _ in range(400):
        copy = list(best or words)
        at = rng.randrange(len(copy))
        copy[at: at + (kind != "insert")] = [] if kind == "delete" else [f"new{rng.randrange(10**6)}"]
        a, b = shingles(words), shingles(copy)
        if len(a & b) >= 0.8 * len(a | b):
            best = copy
            if rng.random() < 0.4:
                break
    return best


def test_edited_copies_of_all_lengths_are_found(spark):
    # Made-up items and copies of them with words replaced, put in or left out.
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items, docs, planted = [], [], {}
    for length in (20, 30, 47, 60, 90, 120, 200):
        for kind in ("replace", "insert", "delete"):
            for _ in range(25):
                item = words(length)
                copy = edited(rng, item, kind)
                if copy:
                    planted[len(docs)] = length, len(items)
                    docs.append((len(docs), " ".join(words(rng.randrange(60)) + copy + words(rng.randrange(60)))))
                    items.append((len(items), " ".join(item)))
    clean = len(docs)
    docs += [(clean + i, " ".join(words(300))) for i in range(100)]
    found = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    assert found <= {(doc, item) for doc, (_, item) in planted.items()}
    for length in {n for n, _ in planted.values()}:
        wanted = {(doc, item) for doc, (n, item) in planted.items() if n == length}
        assert len(found & wanted) >= 0.95 * len(wanted), length


def test_headings_and_formulas_stay():
    parts = ['<h2 id="social-impact">Social</h2>', '<h2 id="cookies">Cookies</h2>', f'<section id="related-work"><p>{LONG}</section>',
             "<p>so <math><mi>x</mi></math> is", f'<div class="comments"><p>{LONG}</div>', f'<div id="comment-list"><p>{LONG}</div>']
    page = f"<body><nav>Home</nav><article><p>{LONG}{f'<p>{LONG}'.join(parts)}</article></body>"
    assert main_text(page).split("\n") == [LONG, "Social", LONG, "Cookies", LONG, LONG, LONG, "so x is", LONG, LONG]


def test_a_million_characters_of_open_tags_take_seconds():
    start = time.process_time()
    assert main_text("<div>word </b>" * 70_000).startswith("word\nword")
    assert time.process_time() - start < 20


@pytest.mark.parametrize("low,high", [(1, 3), (5, 20), (5, 60), (100, 3000)])
def test_documents_of_all_sizes_leave_no_padding(low, high):
    rng = random.Random(low)
    packer = Packer(Limits(segments=4096))
    total = 0
    for i in range(20_000 if high < 100 else 500):
        n = rng.randint(low, high)
        total += n
        packer.add(i, n, n)
    packer.finish()
    used = {}
    for _, _, length, sequence, _ in packer.placed:
        used[sequence] = used.get(sequence, 0) + length
    assert sum(used.values()) == total
    assert sum(n if n & (n - 1) == 0 else 4096 for n in used.values()) == total


def test_examples_are_packed_whole_within_three_limits(spark):
    rng = random.Random(1)
    rows = [(i, n, rng.randint(0, n), "x") for i in range(900) for n in [rng.choice([0, 3, 40, 300])]]
    rows += [(900, None, None, None), (None, 5, 5, "x"), (901, 1001, 1, "x"), (902, 900, 801, "x")]
    examples = spark.createDataFrame(rows, "id long, tokens int, loss_tokens int, OFFSET string").repartition(2)
    packed = pack_examples(examples, Limits(1000, 12, 800))
    assert packed.columns == ["id", "tokens", "loss_tokens", "sequence_id", "offset"]
    sequences = {}
    for r in packed.collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.tokens or 0, r.loss_tokens or 0, r.id))
    assert {i for *_, i in sequences.pop(None)} == {901, 902}
    assert sorted((i for s in sequences.values() for *_, i in s), key=str) == sorted((r[0] for r in rows if r[0] not in (901, 902)), key=str)
    for members in sequences.values():
        members.sort(key=lambda m: m[:2])
        assert [m[0] for m in members] == [sum(m[1] for m in members[:k]) for k in range(len(members))]
        assert sum(m[1] for m in members) <= 1000 and len(members) <= 12 and sum(m[2] for m in members) <= 800
    assert pack_examples(examples.limit(0)).count() == 0
