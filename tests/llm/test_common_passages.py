"""Near duplicates among texts that share a long common passage. All texts are made up for the tests."""

import random
from itertools import combinations

import pytest

from tapline.llm.ngram_join import near_duplicates


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80)])
def test_texts_with_a_common_passage_match_brute_force(spark, n, percent):
    dice = random.Random(n)
    passage = [f"c{i}" for i in range(60)]
    texts = []
    for _ in range(90):
        own = [f"w{dice.randrange(40 if dice.random() < 0.5 else 10 ** 6)}" for _ in range(dice.randrange(1, 14))]
        first = dice.choice([0, 0, 0, 3, 8])
        texts.append(" ".join(passage[first:dice.choice([60, 60, 57])] + own))
    sets = [{tuple(words[i:i + n]) for i in range(len(words) - n + 1)} for words in (t.split() for t in texts)]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, n, percent).collect()} == dict(enumerate(root))
    assert 1 < len(set(root)) < len(texts)


def test_unrelated_texts_with_a_common_passage_end_soon(spark):
    dice = random.Random(1)
    passage = " ".join(f"c{i}" for i in range(400))
    rows = [(i, passage + "".join(f" w{dice.randrange(10 ** 6)}" for _ in range(50))) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(16)
    assert near_duplicates(docs, 4, 85).where("doc_id <> component_id").isEmpty()
