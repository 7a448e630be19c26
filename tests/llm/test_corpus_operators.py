"""Corpus operators on small made-up tables, compared with plain versions of the same rules."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from darkscope.llm import (benchmark_leaks, bpe, chat, language, line_copies, near_copies, page_text, quality, repeats,
                           vector_copies)

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "sho") for b in ("na", "vel", "dor", "pi", "quen")]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, repeated lines, empty and null texts; all invented for the tests."""
    base = prose(1, 120)
    edited = base.split()
    edited[40] = "changed"
    texts = [base, base, " ".join(edited), prose(2, 150), None, "", "one", "one", prose(3, 9),
             prose(4, 30) + "\n" + prose(5, 12), prose(5, 12) + "\n" + prose(6, 40), "  \n\n ", prose(7, 4000)]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shingles string")


def word_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_all_pairs(odd_docs):
    sets = {r.doc_id: word_sets(r.text) for r in odd_docs.collect()}
    expected = {}
    for i, own in sets.items():
        linked = [j for j, other in sets.items() if own and 100 * len(own & other) >= 75 * len(own | other)]
        expected[i] = (len(own), min([i, *linked]))
    groups = near_copies.near_copy_groups(odd_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups} == expected


@pytest.mark.parametrize("group_rows", [2000, 1])
def test_repeats_match_brute_force(odd_docs, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    count = {}
    for t in texts.values():
        for i in range(len(t) - 99):
            count[t[i:i + 100]] = count.get(t[i:i + 100], 0) + 1
    for row in repeats.remove_repeats(odd_docs, 100).collect():
        t = texts[row.doc_id]
        gone = {k for i in range(len(t) - 99) if count[t[i:i + 100]] > 1 for k in range(i, i + 100)}
        assert (row.n_bytes, row.n_removed) == (len(t), len(gone))
        assert bytes(row.kept) == bytes(b for k, b in enumerate(t) if k not in gone)


def test_line_copies_keep_the_first(odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    cleaned = line_copies.remove_line_copies(odd_docs)
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == odd_docs.columns
    assert kept[0] == texts[0] and kept[1] == kept[2] == ""
    assert kept[10] == texts[10].split("\n")[1]
    assert kept[7] == ""
    assert all(kept[i] == texts[i] for i in (3, 4, 5, 6, 8, 9, 11, 12))
    rest = line_copies.remove_line_copies(odd_docs, drop_emptied=True)
    assert {r.doc_id for r in rest.collect()} == set(texts) - {1, 2, 7}


def test_line_copies_equal_all_pairs(spark):
    draw = random.Random(5)
    base = [[draw.choice("abcdefghij") * 2 for _ in range(draw.choice([1, 3, 6, 12, 30]))] for _ in range(12)]
    texts = []
    for _ in range(40):
        lines = []
        for words in draw.choices(base, k=6):
            words = list(words)
            if draw.random() < 0.6:
                words[draw.randrange(len(words))] = "new"
            lines.append(" ".join(words))
        texts.append("\n".join([*lines, " "]))
    seen, expected = [], {}
    for doc_id, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            shingles = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
            if not words or not any(len(shingles & s) >= 0.75 * len(shingles | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(shingles)
        expected[doc_id] = "\n".join(kept)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept lines", F.lit(1))
    cleaned = line_copies.remove_line_copies(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == expected


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = {n: prose(900 + n, n) for n in range(1, 13)}
    docs = spark.createDataFrame(
        [(n, f"{prose(50 + n, 30)} {text} {prose(80 + n, 30)}") for n, text in items.items()] + [(99, None), (100, "")],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (50, ""), (51, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).where("edits = 0").collect()}
    words = {r.doc_id: f" {r.text} " for r in docs.collect()}
    assert found == {(d, n) for d, text in words.items() for n, item in items.items() if f" {item} " in text}


def test_lines_that_share_phrases_only_are_not_verified(spark, monkeypatch):
    phrases = [prose(100 + i, 20) for i in range(12)]
    draw = random.Random(8)
    lines = [" ".join(four) for four in draw.sample(list(itertools.combinations(phrases, 4)), 60)]
    proposed, verified = [], line_copies.verified

    def counted(pairs, sets):
        proposed.append(pairs.count())
        return verified(pairs, sets)

    monkeypatch.setattr(line_copies, "verified", counted)
    docs = spark.createDataFrame([*enumerate(lines), (60, lines[0] + " more")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_copies.remove_line_copies(docs).collect()}
    assert kept == {**dict(enumerate(lines)), 60: ""}
    assert 1 <= sum(proposed) <= 10


def test_shingles_are_counted_as_they_are_hashed(spark, monkeypatch):
    text = "\n".join([*(prose(40 + i, 5) for i in range(8)), *["the same five words again"] * 100])
    lines = line_copies.text_lines(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    monkeypatch.setattr(line_copies, "with_shingles", None)  # counting needs no arrays of shingles
    classes = line_copies.rarity_classes(lines)
    monkeypatch.undo()
    ranks = [r.ranks[0] >> 56 for r in line_copies.with_shingles(lines).select(
        line_copies.by_rarity("shingles", classes).alias("ranks")).collect()]
    assert ranks == [0] * 8 + [19] * 100


def test_short_and_indented_line_copies_go(spark):
    long, unspaced = prose(20, 9), "漢字" * 30
    texts = [f"Read more\n{long}\n{unspaced}\nRead", f"\tread  MORE\r\n\n\t{long}\n{unspaced}", "more read\n\nRead more now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_copies.remove_line_copies(docs).collect()}
    assert kept == {0: texts[0], 1: "", 2: texts[2]}
    rest = line_copies.remove_line_copies(docs, drop_emptied=True)
    assert {r.doc_id for r in rest.collect()} == {0, 2}


def test_tokens_match_the_reference_encoder(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY)
    if not os.path.exists(path):
        pytest.skip("no vocabulary file")
    texts = ["", None, "aaaaaaa aaa", "it's 12345  é日本 🎉\n\n x", "a<|endoftext|>b", prose(8, 500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    known = tokenizers.Tokenizer.from_file(path)
    for row in bpe.encode_documents(docs, bpe.read_vocabulary(path)).collect():
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_snapshots_of_longer_chats_are_dropped(spark):
    # made-up chats: 1 is a snapshot of 2, 3 equals 2, 4 differs in its first turn
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 1, "assistant", "hello"),
             (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (4, 0, "user", "hey"), (4, None, None, None)]
    chats = chat.render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: r.n_turns for r in chats.collect()} == {2: 2, 4: 2}


def test_languages_and_texts_without_letters(spark):
    samples = {"aa": [prose(9, 80)], "bb": ["zzyx wqx yyzw xqzz wyx zwq " * 20]}
    docs = spark.createDataFrame([(1, prose(10, 40)), (2, "WQX zzyx yyzw"), (3, None), (4, "12 !?"), (5, "")],
                                 "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, samples).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}


def test_quality_network_learns_held_out_texts(spark):
    good = [(i, prose(i, 60), 1) for i in range(60)]
    bad = [(100 + i, prose(i, 60).upper().replace(" ", "!! "), 0) for i in range(60)]
    rows = spark.createDataFrame([*good, *bad, (300, None, None), (301, "", None)], "doc_id long, text string, quality int")
    scores = quality.score_documents(rows.select("doc_id", "text"), rows.select("doc_id", "quality").dropna()).collect()
    assert all((r.score >= quality.GOOD_SCORE) == (r.doc_id < 100) for r in scores if r.doc_id < 300)
    assert all(0 <= r.score <= 1 for r in scores)


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(12, 16))
    vectors = np.concatenate([base, base[:6] + draw.normal(0, 0.05, (6, 16)), base[:2]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(50, None, 0), (51, [0.0] * 16, 0), (52, [float("nan")] * 16, 0), (53, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    found = {r.vec_id: r.n_links for r in vector_copies.near_vectors(table).collect()}
    assert found == {i: int(near[i].sum()) - 1 for i in range(len(unit))} | {50: 0, 51: 0, 52: 0, 53: 0}


def test_edited_benchmark_items_are_found(spark):
    item = prose(11, 40)
    edited = item.split()
    edited[10] = "other"
    del edited[25]
    docs = spark.createDataFrame([(1, prose(12, 200) + " " + item + " " + prose(13, 50)), (2, " ".join(edited)),
                                  (3, prose(14, 300)), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found == {(1, 7, 0), (2, 7, 2)}
    assert {r.doc_id for r in benchmark_leaks.remove_leaking_documents(docs, items).collect()} == {3, 4, 5}


def test_main_text_leaves_out_the_site(spark):
    site = "<div>Welcome to this made-up site, which greets every visitor alike</div>"
    pages = [(1, "http://a.test/1", "<nav>Menu</nav><article><h1>Title</h1><p>A &amp; b<p>c  d<form>x</form></article>"),
             (2, "http://a.test/2", site + "<div>First story about rivers.</div>"),
             (3, "http://a.test/3", site + "<div class='ad'>Buy</div><div>Second story.</div>"),
             (4, None, None), (5, "x", "")]
    texts = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in texts.collect()} == {
        1: "Title\nA & b\nc d", 2: "First story about rivers.", 3: "Second story.", 4: "", 5: ""}


@pytest.mark.parametrize("group_rows", [2000, 1])
def test_only_repeats_across_different_pages_are_the_site(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    site, story, chorus, other, quote = (prose(seed, 14) for seed in range(30, 35))
    song = f"<div>{site}</div><div>{chorus}</div><div>{story}</div><div>{chorus}</div>"
    article = f"<article><div>{quote}</div></article>"
    pages = [(1, "http://a.test/1", song), (2, "http://a.test/1?again", song),
             (3, "http://a.test/3", f"<div>{site}</div><div>{other}</div>"),
             (4, "http://a.test/4", article), (5, "http://a.test/5", article + "<p>more</p>")]
    texts = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    sung = f"{chorus}\n{story}\n{chorus}"
    assert {r.page_id: r.text for r in texts.collect()} == {1: sung, 2: sung, 3: other, 4: quote, 5: quote}


def test_pages_without_an_article_are_compared_with_all_pages_of_the_host(spark):
    site, story, other = (prose(seed, 14) for seed in range(36, 39))
    pages = [(1, "http://a.test/1", f"<div>{site}</div><article><p>{other}</p></article>"),
             (2, "http://a.test/2", f"<div>{site}</div><div>{story}</div>")]
    texts = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in texts.collect()} == {1: other, 2: story}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert near_copies.near_copy_groups(docs).count() == 0
    assert line_copies.remove_line_copies(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert language.identify_languages(docs, language.sample_texts(docs)).count() == 0
    assert quality.score_documents(docs, docs.select("doc_id", F.lit(1).alias("quality"))).count() == 0
