"""Spelling variants against comparing every word with every other, on made-up words."""

import random
from collections import Counter

from cardlens.llm import spelling_variants


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "RANGE_WORDS", 40)  # several ranges, so that borders matter
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(2, 5))) for _ in range(150)} | {"a" * 300, "a" * 301}
    texts = [" ".join([w.upper().replace("É", "é")] * rng.choice([1, 2, 3, 9, 60])) + "-3" for w in sorted(words)] + [None, "", "12 ;"]
    count = Counter(w for t in texts if t for w in t[:-2].replace("A", "a").replace("B", "b").split())
    count = {w: n for w, n in count.items() if n >= 2 and len(w) >= 3}
    docs = spark.createDataFrame([(t, k, "x") for k, t in enumerate(texts)], "text string, n int, word string")
    found = spelling_variants.spelling_variants(docs, min_length=3, min_count=2, dominance=3).collect()
    assert len(found) == len(count)
    form = {}
    near = {w: [x for x in count if _one_apart(w, x)] for w in count}
    for w, others in near.items():
        best = min(others, key=lambda x: (-count[x], x), default=None)
        if best and count[best] >= 3 * count[w]:
            form[w] = best
    for r in found:
        root = r.word
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (
            form.get(r.word), root, count[r.word], len(near[r.word]), count.get(form.get(r.word)))


def test_no_words_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling_variants.spelling_variants(docs).count() == 0
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0
