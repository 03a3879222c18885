"""Short benchmark items, counts of the quality rules against a plain version, and shards of texts without spaces."""

import random
import re
from collections import Counter

import pyarrow as pa

from tapline.llm.decontamination import benchmark_passages, find_passages, prepare
from tapline.llm.quality_rules import measure_quality
from tapline.llm.sharding import shard_documents


def _words(dice, n, kinds):
    return [f"w{dice.randrange(kinds)}" for _ in range(n)]


def _distance(item, text):
    """Least number of word edits from ``item`` to a stretch of ``text``."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        before, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (word != other)))
    return min(row)


def test_items_of_any_length_are_found_as_by_brute_force():
    dice = random.Random(2)
    items = [_words(dice, n, 5000) for n in (1, 2, 3, 4, 5, 6, 7, 9, 10, 12) for _ in range(12)]
    texts, want = [], set()
    for item in items:
        own = list(item)
        for _ in range(len(item) // 5):
            k = dice.randrange(len(own))
            own[k:k + 1] = dice.choice([["new"], [], [own[k], "new"]])
        texts.append(_words(dice, 20, 5000) + own + _words(dice, 20, 5000))
        texts.append(list(item))
    for t, text in enumerate(texts):
        want |= {(t, i) for i, item in enumerate(items) if _distance(item, text) <= len(item) // 5}
    column = pa.array([" ".join(t) for t in texts])
    found = {(row, int(ready.ids[item])) for ready in prepare([str(i) for i in range(len(items))], [" ".join(i) for i in items], 20)
             for row, item, *_ in find_passages(ready, column)}
    assert found <= want
    exact = {(t, i) for t, i in want if " ".join(items[i]) + " " in " ".join(texts[t]) + " " and _distance(items[i], texts[t]) == 0}
    assert exact <= found
    assert len(found) >= 0.95 * len(want)


def test_short_and_long_items_in_one_benchmark(spark):
    docs = spark.createDataFrame([(1, "so One Two it is"), (2, "a b X d e"), (3, "nothing of it"), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([("two", "one two"), ("five", "a b c d e"), ("none", " "), ("null", None)], "item_id string, text string")
    found = benchmark_passages(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(1, "two", 0), (2, "five", 1)]


def _plain_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    again = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed)


def test_counts_of_the_quality_rules_match_a_plain_version(spark):
    dice = random.Random(7)
    texts = [None, "", " \n\t", "é ü # <b>\n\n#"] + [
        "".join(dice.choice(["a", "bé", "c", "#", "日本"]) + dice.choice([" ", " ", "\n", "\t "]) for _ in range(dice.randrange(1, 90)))
        for _ in range(150)] + [" ".join(_words(dice, 40, 60)) for _ in range(100)]
    rows = measure_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == _plain_quality(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.kept and r.base_failed)


def test_a_stammering_text_is_rejected_by_its_repeats_alone(spark):
    stammer = " ".join(w for i in range(12) for w in [f"w{i}"] * 5)
    clean = " ".join(f"w{i}" for i in range(60))
    stammering, plain = measure_quality(spark.createDataFrame([(1, stammer), (2, clean)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert not stammering.base_failed and stammering.n_repeat_words == 0 and not stammering.kept
    assert plain.kept


def test_tokens_are_balanced_with_and_without_spaces(spark):
    dice = random.Random(5)
    texts = ["".join(dice.choice("日本語中文字") for _ in range(dice.randrange(5, 60))) if i % 2 else " ".join(_words(dice, dice.randrange(5, 60), 99))
             for i in range(6000)]
    tokens = {i: len(t) if i % 2 else len(t.split()) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, tokens[i]) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    for counts in (None, "n"):
        totals = Counter()
        for r in shard_documents(docs, 4, tokens_column=counts).collect():
            totals[r.shard] += tokens[r.doc_id]
        assert max(totals.values()) <= 1.02 * min(totals.values())
