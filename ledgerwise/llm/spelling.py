"""Spellings of one word found among a corpus's words.

Words are near when one inserted, deleted or replaced letter turns one into the
other.  Their letters then differ little: a word's letters form a set with an
element for each letter and its first, second, ... occurrence, and the sets of
near words differ in at most two elements.

The elements fall into ``PARTS`` parts.  Two differing elements leave all but
two parts equal, so a word has one signature for each choice of two parts to
leave out, and near words share one at least.  Near words of six letters or
more also agree in their first or last three letters, which each signature
includes.  Words with equal signatures are joined and then compared exactly.

A word takes the form of its most frequent near word, where that is so much
more frequent that the word may well be a misspelling of it.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerwise.llm.columns import ascii_lower
from ledgerwise.session import written_table

PARTS = 6
#: Letters at one end that near words have in common; words have twice as many at least.
END = 3
#: Runs of letters, those of western European languages included.
LETTERS = "[A-Za-zÀ-ÿ]+"


def signatures(word: str) -> list[str]:
    """Signatures that every word near to ``word`` shares one of."""
    seen: Counter[str] = Counter()
    parts = [""] * PARTS
    for letter in sorted(word):
        parts[(ord(letter) + 3 * seen[letter]) % PARTS] += letter
        seen[letter] += 1
    ends = f"{word[:END]}-", f"-{word[-END:]}"
    out = []
    for a, b in combinations(range(PARTS), 2):
        rest = " ".join(p for i, p in enumerate(parts) if i not in (a, b))
        out += [f"{a}{b} {end} {rest}" for end in ends]
    return out


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each run of letters in ``text``, named ``word``, in place of the text.

    ASCII letters are in lower case.  A null text has no run.
    """
    runs = F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word")
    return docs.select(*[c for c in docs.columns if c not in (text, "word")], runs).withColumn("word", ascii_lower(F.col("word")))


def group_spellings(words: DataFrame, least_letters: int = 2 * END, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Near words and forms of the words in ``word``, which has a row for each occurrence.

    Words with fewer letters than ``least_letters`` or fewer occurrences than
    ``least_count`` are left out, as are nulls.  Returns ``word``, its number
    of occurrences ``n``, its number of near words ``n_near``, and its ``form``:
    the most frequent near word, of equals the first in code-point order, if it
    occurs at least ``ratio`` times as often as the word; else null.  ``form_n``
    is how often the form occurs; ``root`` is the last of the forms that follow
    on one another, or the word itself.
    """
    if least_letters < 2 * END:
        raise ValueError(f"near words of fewer than {2 * END} letters may share no signature")
    if ratio < 2:
        raise ValueError("a form must be more frequent than the word")
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    counts = written_table(counts, "words")
    signed = counts.select("word", "n", F.explode(F.udf(signatures, ArrayType(StringType()), useArrow=True)("word")).alias("signature"))
    signed = signed.withColumn("signature", F.xxhash64("signature"))
    # A word has 30 signatures, so few words can make many rows: neither side may go whole to every task.
    a, b = signed.alias("a").hint("merge"), signed.alias("b").hint("merge")
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")) & one_edit)
    pairs = pairs.select(F.col("a.word"), F.col("a.n"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()
    ways = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = pairs.select(F.inline(ways)).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = counts.join(best, "word", "left")
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.other"))
    found = written_table(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"),
                                       F.when(form.isNotNull(), -F.col("best.less")).alias("form_n")), "forms")
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")).select("word", "form", "root", "n", "n_near", "form_n")


def _last_forms(links: DataFrame) -> DataFrame:
    """Each ``word`` with the last ``root`` that its links lead to.

    Every round doubles the length of the way that a word has gone.  Forms grow
    more frequent on it, so there is no ring and few rounds do.
    """
    while True:
        links = written_table(links, "roots")
        further = links.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        ahead = links.join(further, F.col("root") == F.col("_at"))
        if ahead.isEmpty():
            return links
        links = links.join(further, F.col("root") == F.col("_at"), "left").select("word", F.coalesce("_next", "root").alias("root"))
