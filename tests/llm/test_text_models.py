"""Models over texts: accuracy on held-out rows, and exact sums, counts and round trips."""

from __future__ import annotations

import base64
import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlog.llm import bpe, language, pages, toxicity
from fleetlog.llm.token_counts import LongestMatchAutomaton, count_tokens

ODD = [None, "", " \n", "1234 ...", "\x1c \x85 ", "<|endoftext|> a  <|endoftext|>", "x" * 5000, "é" * 400 + " 漢字² Ⅷ it's 'll"]


def test_one_toxic_sentence_is_found_and_named(spark):
    # The insults are made up for the test.
    rng, words = random.Random(1), "the river runs over old stones while people walk along green fields and talk".split()
    sentence = lambda: " ".join(rng.choice(words) for _ in range(8))
    rows = []
    for i in range(400):
        lines = [sentence() for _ in range(rng.randint(1, 12))]
        if i % 4 == 0:
            lines[rng.randrange(len(lines))] += rng.choice([" blorkhead", " blorking", " vextwit"])
        rows.append((i, ". ".join(lines), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000 + n, t) for n, t in enumerate(ODD)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels, F.col("doc_id") < 200)
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((got[i] >= 0.3) == bool(y) for i, _, y in rows[200:])
    assert all(0 <= got[1000 + n] < 0.3 for n in range(len(ODD)))
    named = toxicity.toxic_sentences(docs, model, 0.3).collect()
    assert {r.doc_id for r in named} >= {i for i, _, y in rows if y}
    assert all("blork" in r.sentence or "vext" in r.sentence for r in named)
    assert toxicity.score(docs.limit(0), toxicity.learn(docs.limit(0), labels)).collect() == []


def borderline_documents(spark):
    """2,000 documents, 200 of them toxic; of those with the word "vextwit", two in five are.  The insult is made up for the test."""
    rng, words = random.Random(5), "the river runs over old stones while people walk along green fields and talk".split()
    rows = [(i, " ".join(rng.choices(words, k=8)) + " vextwit" * (i < 150 or 200 <= i < 425), int(i < 200)) for i in range(2000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")


def test_toxicity_scores_keep_their_level_when_clean_documents_are_sampled(spark):
    docs, labels = borderline_documents(spark)
    whole, sampled = (toxicity.learn(docs, labels, fit_rows=n).score("people talk vextwit") for n in (4000, 400))
    assert abs(whole - 0.4) < 0.1 and abs(sampled - whole) < 0.1


def test_the_pipeline_drops_what_is_called_toxic(spark, tmp_path):
    for name, table in zip(("documents", "labels"), borderline_documents(spark)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = spark.createDataFrame([(1, "people talk vextwit"), (2, "people talk")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()] == [2]


def test_language_sums_all_segmentations_and_tells_texts_apart(spark):
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    model = language.PieceModel(pieces, ["x", "y"])
    model.weights = np.random.default_rng(0).dirichlet(np.ones(5), 2).T

    def total(word, column):
        return 1.0 if not word else sum(model.weights[n, column] * total(word[len(p):], column) for n, p in enumerate(pieces) if word.startswith(p))

    words = ["a", "abab", "babaab", "aaba"]
    want = [[math.log(total(w.encode(), c)) for c in (0, 1)] for w in words]
    assert np.allclose(model.word_scores(words), want)

    texts = {"en": "the people are walking through this town with their friends", "de": "die leute gehen heute durch diese schöne stadt nach hause"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(texts[lang].split(), k=6)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows + [(1000 + n, t, None) for n, t in enumerate(ODD)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.learn(docs, usable=F.col("doc_id") < 60)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[1000 + n].lang_pred == "und" for n in range(len(ODD))] == [True] * 5 + [False] * 3
    assert language.identify(docs.limit(0), language.learn(docs.limit(0))).collect() == []


def test_a_long_run_in_an_unknown_script_leaves_the_language_to_the_other_words(tmp_path):
    ranks = tmp_path / "pieces"
    ranks.write_bytes(b"\n".join(base64.b64encode(p) + b" 0" for p in (b"the", b"through", b"straight", "straße".encode(), b"two words")))
    pieces = language.letter_pieces(str(ranks))
    assert {b"the", b"through", b"straight", "straße".encode()} < set(pieces) and len(pieces) == 260
    counts = [Counter({"durch": 9_000_000, "straße": 9_000_000}), Counter({"through": 9_000_000, "straight": 9_000_000})]
    model = language.PieceModel(pieces, ["de", "en"]).fit(counts)
    names, sure = model.predict(["through " + "\u12a0" * 32 + " straight", "\u10d0" * 32 + " durch"])
    assert names == ["en", "de"] and all(0.5 < p <= 1 for p in sure)


def test_longest_match_counts_equal_cutting_piece_by_piece(spark):
    def greedy(word, pieces, mark):
        at = n = 0
        while at < len(word):
            inside = mark if at else b""
            ends = [e for e in range(len(word), at, -1) if inside + word[at:e] in pieces and not (mark and not at and word[:e].startswith(mark))]
            if not ends:
                return 1
            at, n = ends[0], n + 1
        return n

    rng = random.Random(1)
    some = lambda most: bytes(rng.choice(b"abc") for _ in range(rng.randint(1, most)))
    for n in range(300):
        mark = (b"", b"##")[n % 2]
        pieces = {some(5) for _ in range(9)} | ({mark + some(4) for _ in range(8)} if mark else set())
        automaton = LongestMatchAutomaton(pieces, mark)
        for _ in range(30):
            word = some(12)
            assert automaton.pieces_in(word) == greedy(word, pieces, mark)
    docs = spark.createDataFrame([(t, 1) for t in ODD], "text string, n_words int")
    assert [r.n_words for r in count_tokens(docs).collect()] == [0, 0, 0, 2, 2, 3, 1, 5]


def test_token_ids_equal_the_tokenizer_and_decode_to_the_text(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe.vocabulary_path(None))
    docs = spark.createDataFrame([(t, [1]) for t in ODD], "text string, ids array<int>")
    coded = bpe.encode(docs)
    assert [r.ids for r in coded.collect()] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD]
    assert [r.text for r in bpe.decode(coded).collect()] == [t or "" for t in ODD]


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a>x</a></nav><div class="cookie-notice">We use cookies</div>
    <aside class=sidebar>Side text, long enough to look like an article of its own</aside><div class="post"><h2>A title &amp; more</h2><div>
    <p>First   one <a href=x>link</a> goes on for a while, with text.<p>Second&nbsp;one is here<br>too.<ul><li>item<li>last</ul></div></div>
    <section id="comments"><p>Great article, thanks a lot for sharing this with us!</p></section><footer>c</footer><script>if(a<b){x("</p>")}</script></body>"""
    odd = [page, None, "", "plain", "a < b <p>x & y", "<div><nav>menu</div><p>after", "<p" * 50]
    got = pages.extract(spark.createDataFrame([(p, "u") for p in odd], "html string, text string")).collect()
    assert [r.text for r in got] == [
        "A title & more\nFirst one link goes on for a while, with text.\nSecond one is here too.\nitem\nlast", "", "", "plain", "a < b\nx & y", "after", got[6].text]
    assert all(r.n_chars == len(r.text) for r in got)


def test_main_text_keeps_article_parts_whose_attributes_only_resemble_surroundings():
    kept = [
        '<div style="overflow:hidden">{}</div>', '<div class="post overflow-hidden">{}</div>', '<h2 id="related-work">{}</h2>', '<h3 class="menu">{}</h3>',
        '<section id="legal-status">{}</section>', '<section id="legal">{}</section>', '<p data-id="ad" title="a hidden id=ads">{}</p>',
        '<div aria-hidden="false">{}</div>', '<div class="alert alert-info">{}</div>', '<div style="overflow:hidden"><article>{}</article></div>']
    left_out = [
        "<div hidden>{}</div>", '<p HIDDEN="">{}</p>', '<div aria-hidden="true">{}</div>', '<div class="box ad">{}</div>', "<div class='siteFooter'>{}</div>",
        "<div id=comments>{}</div>", '<div class="related_posts">{}</div>', '<div role="navigation">{}</div>', '<div title="a > b" class="legal">{}</div>']
    for n, part in enumerate(kept + left_out):
        text = "This part has some words of its own."
        page = f"<body><article><p>The article starts with a first line.</p>{part.format(text)}<p>It ends here.</p></article></body>"
        assert (text in pages.main_text(page).split("\n")) == (n < len(kept)), part


@pytest.mark.parametrize("page", ["<p" * 500_000, "plain text <b " * 70_000, '<p a="x>' * 120_000 + '"', "<nav>" + "<div>" * 150_000, "<i>" * 200_000 + "</b>" * 100_000])
def test_broken_pages_take_time_in_proportion(page):
    start = time.perf_counter()
    pages.main_text(page)
    assert time.perf_counter() - start < 5 * len(page) / 1e6 + 1


def test_main_text_of_a_marked_article_and_its_short_passages():
    dense = "A notice about how this site works, with a good many words and not one link, that looks like text of an article. "
    long = "<p>A long passage of the article, which goes on for a good while before it ends.</p>" * 6
    assert pages.main_text(f"<div>{dense * 3}</div><article><h1>Title</h1><p>Short article.</p></article>") == "Title\nShort article."
    assert pages.main_text(f"<div><section>{long}</section><p>The end.</p></div>").split("\n")[-1] == "The end."
    assert pages.main_text("<p>Let <math><mi>x</mi></math> be small</p>") == "Let x be small"
    assert pages.main_text("a < b, <3 and 5 > 4 <b") == "a < b, <3 and 5 > 4 <b"


def test_languages_need_letters_and_long_runs_count_whole():
    assert language.letter_runs("½ ² 12 a_b Ⅷ") == ["a", "b"]
    model = language.PieceModel([b"ab", b"ba", *[bytes([b]) for b in range(256)]], ["x", "y"])
    model.weights = np.random.default_rng(1).dirichlet(np.ones(258), 2).T
    for word in ("ab" * 128, "aß" * 85):
        assert np.allclose(model._run_score(word.encode()), model.word_scores([word])[0])
    split = model.word_scores(["ab" * 300])[0]
    assert np.all(split > 2 * model.word_scores(["ab" * 150])[0])  # pieces may also lie across any cut
    assert model.predict(["½ ²", None, ""])[0] == ["und"] * 3


def test_token_ids_equal_the_library_for_recent_letters():
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path(None)
    with open(path, encoding="utf-8") as f:
        table = bpe.WordTable(f.read())
    chars = [chr(c) for c in [*range(0xA7C0, 0xA7E0), *range(0x1C80, 0x1C90), *range(0x10D40, 0x10D90), *range(0x2EBF0, 0x2EC10), 0x85, 0xA0, 0x200B, 0x3000, 0x1F600]]
    texts = [f"x{c}y 1{c} {c}{c}\n{c}'s" for c in chars]
    offsets, ids = table.encode(texts)
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [e.ids for e in want]
    assert table.unlike
