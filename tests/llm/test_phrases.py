"""Phrase mining against plain counts, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tapline.llm.phrases import Summary, mine_phrases

SCHEMA = "doc_id long, text string, lang string, n int, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows, top, threshold):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if a >= threshold and len(k[1]) > 1}
    longer = defaultdict(int)
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                longer[lang, words[i:i + n]] = max(longer[lang, words[i:i + n]], a)
    best = defaultdict(list)
    for (lang, words), a in frequent.items():
        if 100 * longer[lang, words] < 80 * a:
            score, k = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k)
                           for k in range(1, len(words)))
            best[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, found in best.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1))


def test_phrases_match_plain_counts(spark):
    dice = random.Random(8)
    vocabulary = [f"w{i}" for i in range(25)] + ["Öl", "ÖL", "\x00", "a\x1fb", " "]
    rows = []
    for _ in range(300):
        words = [dice.choice(vocabulary) for _ in range(dice.randrange(60))]
        for _ in range(dice.randrange(4)):
            words[dice.randrange(len(words) + 1):0] = ["New", "york", "CITY", "hall"][:dice.randrange(2, 5)]
        text = "".join(w + dice.choice([" "] * 12 + ["  ", "\t", ", ", ".", "\n", "!? "]) for w in words)
        rows.append((text, dice.choice(["en", "en", "de", None, "und"])))
    rows += [("new york " * 20_000, "en"), (None, "en"), ("", None), (" . ", "fr")] + [("a b a", "de")] * 400
    docs = spark.createDataFrame([(i, t, lang, 1, "p") for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = sorted(tuple(r) for r in mine_phrases(docs.repartition(5), top=150).collect())
    assert found == plain_counts(rows, 150, 30) and {r[0] for r in found} == {"en", "de", "und"}


@pytest.mark.parametrize("texts", [[], [None, ""], ["too rare"]])
def test_tables_without_frequent_phrases_give_no_rows(spark, texts):
    docs = spark.createDataFrame([(i, t, None, 1, "p") for i, t in enumerate(texts)], SCHEMA)
    assert mine_phrases(docs).count() == 0


def test_a_full_summary_keeps_every_frequent_key():
    dice = np.random.default_rng(4)
    threshold = 50
    keys = np.concatenate([dice.integers(0, 1 << 40, 3_000_000), np.repeat(np.arange(200), threshold)]).astype(np.uint64)
    dice.shuffle(keys)
    summary = Summary(len(keys), threshold)
    for part in np.array_split(keys, 20):
        summary.add(*np.unique(part, return_counts=True))
    left = summary.survivors()
    assert summary.lowered and summary.lowered < threshold
    assert np.isin(np.arange(200), left).all() and len(left) <= summary.capacity
