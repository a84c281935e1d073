"""Spelling variants against a comparison of all pairs of words. All words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from rollcall.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def crowded_words():
    """Words of few letters, most of which start or end alike."""
    r = random.Random(5)
    some = lambda n: "".join(r.choices("abé", k=n))
    return sorted({some(r.randint(1, 7)) for _ in range(250)} | {"prefixes" + some(r.randint(0, 5)) for _ in range(250)} | {some(r.randint(0, 4)) + "endings" for _ in range(150)})


@pytest.mark.parametrize("pairs", [3, 20_000])
def test_near_words_are_all_pairs_one_edit_apart(spark, pairs):
    words = crowded_words()
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), pairs).collect()
    assert sorted((r.a, r.b) for r in found) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_variants_equal_brute_force(spark):
    r = random.Random(6)
    words = [w for w in crowded_words() if r.random() < 0.4]
    texts = [None, "", "12 .. 3"] + [" ".join(r.choices(words, weights=[6 ** (i % 6) for i in range(len(words))], k=400)).replace("a", r.choice("aA")) for _ in range(40)]
    documents = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(4)
    counts = Counter(w for t in texts for w in re.findall(spelling.LETTERS, (t or "").replace("A", "a")))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: sorted((-counts[o], o) for o in counts if one_edit(w, o)) for w in counts}
    form = {w: o[0][1] if o and -o[0][0] >= 5 * counts[w] else None for w, o in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling.spelling_variants(documents).collect()
    want = [(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()]
    assert sorted((x.word, x.n, x.n_near, x.form, x.form_n, x.root) for x in found) == sorted(want)
    assert any(form[f] for f in form.values() if f)  # chains of forms occur


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "text string"), ratio=1)
