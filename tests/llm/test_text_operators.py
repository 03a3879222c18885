"""The training-data operators on small rows made up for the tests, against brute force and the libraries they match."""

import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from corpus_pipeline import near_duplicates_out
from tapline.llm.components import connected_components
from tapline.llm.decontamination import benchmark_passages, find_passages, prepare, without_passages
from tapline.llm.importance import resample
from tapline.llm.language import identify_languages, train
from tapline.llm.line_dedup import aligned_lines, drop_repeated_lines
from tapline.llm.ngram_join import near_duplicates
from tapline.llm.pieces import PieceMachine, encode_pieces, model_path
from tapline.llm.quality_rules import drop_low_quality, longest_repeats, measure_quality
from tapline.llm.sharding import shard_documents
from tapline.llm.token_counts import count_tokens
from tapline.llm.url_filter import judge_urls

# extra columns carry names that operators use inside
SCHEMA = "doc_id long, text string, id string, gram int, class string"
ODD = [None, "", "  \n ", "one", "\n\n", "x " * 5000, "é" * 3000, "a\x00b", "<|endoftext|> ▁ <b>", "one"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, i, "c") for i, t in enumerate(texts)], SCHEMA)


def sentence(dice, n, words=400):
    return " ".join(f"w{dice.randrange(words)}" for _ in range(n))


@pytest.mark.parametrize("texts", [ODD, []])
def test_every_operator_takes_odd_and_empty_tables(spark, texts):
    docs = documents(spark, texts)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    bench = spark.createDataFrame([(1, None), (2, ""), (3, "q r s t u v w x y z")], "item_id long, text string")
    for found in (near_duplicates(docs), drop_repeated_lines(docs), encode_pieces(docs, model_path()),
                  measure_quality(docs), count_tokens(docs, tokenizer), shard_documents(docs), without_passages(docs, bench),
                  identify_languages(docs, train(docs.select(F.lit("en").alias("lang"), "text")))):
        assert found.count() == len(texts)
    assert benchmark_passages(docs, bench).count() == 0
    assert drop_low_quality(docs).count() == 0
    labels = spark.createDataFrame([], "id long, good boolean")
    assert resample(docs, labels).count() == 0


def test_near_duplicates_match_brute_force(spark):
    dice = random.Random(5)
    texts = []
    for _ in range(12):
        base = sentence(dice, dice.randrange(3, 90)).split()
        for _ in range(dice.randrange(1, 9)):
            own = base[:]
            for _ in range(dice.randrange(4)):
                own[dice.randrange(len(own))] = f"w{dice.randrange(400)}"
            texts.append(" ".join(own).upper() if dice.random() < 0.2 else " ".join(own))
    texts += ODD
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), 4, 85).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("SELECT 99L, 98L"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 98: 98, 99: 98}


def test_pieces_equal_the_library(spark):
    library, machine = sentencepiece.SentencePieceProcessor(model_file=model_path()), PieceMachine(model_path())
    dice = random.Random(2)
    parts = [*" \n\tabcdething.,'0世😀\x00é", "the ", "aaaa", "    ", "tion", "▁"]
    for _ in range(3000):
        text = "".join(dice.choice(parts) for _ in range(dice.randrange(40)))
        ids = machine.encode(text)
        assert ids == library.encode(text)
        assert "▁" in text or machine.decode(ids) == text


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    dice = random.Random(3)
    parts = [*" \t\n\x1c\x85　'slaé世😀.,!1²", "'ll", "<|endoftext|>", "<|end"]
    texts = ["".join(dice.choice(parts) for _ in range(dice.randrange(40))) for _ in range(500)] + ODD
    library = tokenizers.Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, texts), path).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_longest_repeats_match_brute_force():
    dice = random.Random(4)
    rows = [[dice.randrange(3) for _ in range(dice.randrange(1, 25))] for _ in range(60)]
    got = longest_repeats(np.array([x for r in rows for x in r], dtype=np.uint64), np.cumsum([0, *map(len, rows)]))
    want = [max((n for n in range(1, len(r) - i + 1) for j in range(len(r) - n + 1) if j != i and r[j:j + n] == r[i:i + n]),
                default=0) for r in rows for i in range(len(r))]
    assert got.tolist() == want


def test_repeated_lines_go_from_the_later_document(spark):
    long = [" ".join(f"l{i}w{k}" for k in range(9)) for i in range(6)]
    texts = ["\n".join([long[0], "short", long[1], "end"]), "\n".join(["own words", long[0], "short", long[1], "other"]),
             "\n".join(long[2:4]), "\n".join([long[3], "mine", long[2]]), "short\nend", "\n".join(long[2:4])]
    got = {r.doc_id: (r.text, r.emptied) for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert got[0][0] == texts[0] and got[4][0] == texts[4]
    assert got[1][0] == "own words\nother"
    assert got[3][0] in (f"{long[3]}\nmine", f"mine\n{long[2]}")  # crossed lines: one of them is aligned
    assert got[5][1] and not got[2][1]
    assert aligned_lines([(0, 3, 1, 0), (0, 1, 2, 0), (0, 4, 3, 1)]) in ([1, 3, 4], [2, 3, 4])


def test_short_lines_go_with_their_block(spark):
    long = [" ".join(f"l{i}w{k}" for k in range(9)) for i in range(3)]
    verse = ["one two three", "four five", "six seven", "eight nine ten", "eleven"]
    texts = ["\n".join(["Title", "by me", long[0], "a b", "c d", "end"]), "\n".join(["Title", "by me", long[0], "a b", "c d", "end"]),
             "\n".join(["by me", long[0], "a b", "other"]), "\n".join(verse), "\n".join(["mine", *verse, "mine too"]),
             "few words", "few words", "few words\nmore"]
    got = {r.doc_id: (r.text, r.emptied) for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i][0] for i in (0, 3, 5, 7)] == [texts[i] for i in (0, 3, 5, 7)]
    assert got[1][1] and got[6][1]
    assert got[2][0] == "other" and got[4][0] == "mine\nmine too"


def test_repeats_within_a_text_align_in_order(spark):
    long = [" ".join(f"l{i}w{k}" for k in range(9)) for i in range(5)]
    texts = ["\n".join([long[0], long[1], long[2], long[0], long[3]]),
             "\n".join([long[0], long[1], long[2], long[0], long[3]]),
             "\n".join([long[0], "mine", long[1], "my own", long[0], "all mine", long[3]]), "\n".join([long[4], long[1], long[4]]),
             "\n".join([long[4], "mine", long[4], "my own", long[4]])]
    got = {r.doc_id: (r.text, r.emptied) for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert got[0][0] == texts[0] and got[1][1]
    assert got[2][0] == "mine\nmy own\nall mine" and got[4][0] == "mine\nmy own"


def test_passages_in_another_order_go_too(spark):
    a, b, c, d = (" ".join(f"l{i}w{k}" for k in range(9)) for i in range(4))
    texts = ["\n".join([b, a]), "\n".join([a, b]), "\n".join([a, b]), "\n".join([c, "short", d, "mine", a, b]),
             "\n".join([a, b, "my own", c, "short", d])]
    got = {r.doc_id: (r.text, r.emptied) for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert got[0][0] == texts[0] and got[1][0] in (a, b)  # no earlier text has both in this order
    assert got[2][1] and got[3][0] == "\n".join([c, "short", d, "mine"]) and got[4][0] == "my own"


def test_near_duplicate_stage_keeps_rows_without_id_and_one_row_an_id(spark):
    text, other = sentence(random.Random(8), 60), sentence(random.Random(9), 60)
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text), (3, other)], "doc_id long, text string")
    got = near_duplicates_out(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, text), (0, text), (1, text), (3, other)]


def test_edited_benchmark_passages_are_found():
    dice = random.Random(6)
    items = [sentence(dice, dice.randrange(14, 60), 5000) for _ in range(40)]
    ready, = prepare([str(i) for i in range(40)], items, 20)
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        for _ in range(int(ready.edits[i])):
            k = dice.randrange(len(words))
            words[k:k + 1] = dice.choice([["new"], [], ["new", words[k]]])
        texts.append(" ".join([sentence(dice, 50, 5000), *words, sentence(dice, 30, 5000)]))
    found = {(row, item) for row, item, *_ in find_passages(ready, pa.array(texts))}
    assert len(found & {(i, i) for i in range(40)}) >= 37 and all(row == item for row, item in found)
    assert sorted(find_passages(ready, pa.array(texts), most=5)) == sorted(find_passages(ready, pa.array(texts)))


def test_held_out_languages_and_mixed_text(spark):
    dice = random.Random(7)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["жи", "ще", "да"]}
    text = lambda lang, n: " ".join("".join(dice.choice(parts[lang]) for _ in range(3)) for _ in range(n))
    model = train(spark.createDataFrame([(x, text(x, 40)) for x in parts for _ in range(10)], "lang string, text string"))
    texts = [text(x, 12) for x in parts for _ in range(10)] + [text("aa", 20) + " " + text("bb", 10), "12 ×", None]
    got = [r for r in identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert [r.lang_pred for r in got] == ["aa"] * 10 + ["bb"] * 10 + ["cc"] * 10 + ["aa", "und", "und"]
    assert [(s.lang, s.n_words) for s in got[30].spans] == [("aa", 20), ("bb", 10)]


def test_long_texts_of_signs_have_no_language(spark):
    model = train(spark.createDataFrame([("aa", "kalo mika"), ("cc", "жище даже")], "lang string, text string"))
    texts = ["\u2014" * 22, "\U0001f600 " * 16, "\u2500" * 3000 + "\n12", "\u2014" * 3000 + " ж", "kalo"]
    got = identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score, r.spans) for r in got[:3]] == [("und", 0.0, [])] * 3
    assert all(r.lang_pred != "und" and r.score > 0 and r.spans for r in got[3:])


def test_sample_prefers_texts_like_the_good_ones(spark):
    dice = random.Random(8)
    texts = [sentence(dice, 60, 50) if i % 2 else " ".join(f"junk{dice.randrange(50)}" for _ in range(60)) for i in range(200)]
    labels = spark.range(80).select("id", (F.col("id") % 2 == 1).alias("good"))
    got = [r.doc_id for r in resample(documents(spark, texts), labels).collect()]
    assert len(got) == 100 and sum(i % 2 for i in got) >= 98


def test_shards_are_even_and_slots_gapless(spark):
    dice = random.Random(9)
    texts = ["copy " * 100] * 300 + [sentence(dice, dice.randrange(1, 300)) for _ in range(1500)]
    rows = shard_documents(documents(spark, texts), 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 1800 and sizes.max() <= 1.01 * sizes.min()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_rules_come_first_and_distrust_flows_against_links(spark):
    link = '<a class="x" href="{}">t</a>'
    pages = spark.createDataFrame([
        (1, "http://WWW.Example.com/en/x?q", None), (2, "https://a.example.com/en/", ""), (3, "http://example.com/fr/", ""),
        (4, "http://bad.net/es/1", ""), (5, "http://friend.org/p", link.format("http://bad.net/es/1")), (6, None, ""),
        (7, "no scheme", ""), (8, "http://other.org?x=://y/", link.format("/local")), (9, "http://xexample.net/de/", "")],
        "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got[1] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[2][2:] == ("example.com/en/", "block") and got[3][2:] == ("com/", "allow")
    assert got[4][2:] == ("net/es/", "block") and got[5][2:] == (None, "block")
    assert got[6] == got[7] == ("", "", None, "allow") and got[8] == ("other.org", "", None, "allow")
    assert got[9][2:] == (None, "allow")
