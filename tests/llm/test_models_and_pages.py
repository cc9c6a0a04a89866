"""Trained models on held-out rows, neighbour search against brute force, and page text. All rows are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from homeledger.llm import language_id, toxicity
from homeledger.llm.html_text import extract_main_text, main_text
from homeledger.llm.neighbours import nearest_neighbours

WORDS = {"en": "the of and to in is that with for was on are this have from".split(), "de": "der die und für über nicht mit ein zu groß schön wäre auf ist von".split()}


def _documents(count, seed):
    r = random.Random(seed)
    for i in range(count):
        lang = r.choice(sorted(WORDS))
        words = [r.choice(WORDS[lang]) for _ in range(r.randint(8, 60))]
        toxic = r.random() < 0.4
        if toxic:
            words.insert(r.randrange(len(words)), r.choice(["grobnik", "grobnaster", "Grobnulf"]))
        yield i, " ".join(words), lang, int(toxic)


def test_toxicity_on_unseen_documents(spark):
    docs = spark.createDataFrame(list(_documents(600, 1)), "doc_id long, text string, lang string, toxic int")
    network = toxicity.train_on_labels(docs)
    fresh = list(_documents(200, 2)) + [(900, None, None, 0), (901, "", None, 0), (902, "...", None, 0)]
    frame = spark.createDataFrame([(*row, 7.0) for row in fresh], "doc_id long, text string, lang string, toxic int, score double")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(frame, network).collect()}
    assert np.mean([got[i] == toxic for i, _, _, toxic in fresh]) > 0.95
    kept = toxicity.drop_toxic(frame, network)
    assert kept.columns == frame.columns and {r["doc_id"] for r in kept.collect()} == {i for i, p in got.items() if not p}
    assert toxicity.train_on_labels(docs.where("toxic = 0")) is None


def test_toxicity_is_learned_from_every_labelled_document(spark):
    r = random.Random(9)
    rows = [" ".join(r.choices(WORDS["en"], k=12)) for _ in range(3000)]
    marks = ["".join(r.choices("bdfgklmnprstvz", k=9)) for _ in range(300)]
    docs = [(i, f"{text} {marks[i % 300]}" if i < 1500 else text, "en") for i, text in enumerate(rows)]
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(3000)], "doc_id long, toxic int")
    network = toxicity.train_on_labels(spark.createDataFrame(docs, "doc_id long, text string, lang string"), labels)
    # Each made-up mark is in 5 of 1500 toxic documents, so a part of them would not show it often enough.
    scores = network.scores(*toxicity._buffer([f"the of and {mark} to in is" for mark in marks] + rows[1500:1800]))
    assert (scores[:300] >= 0.5).mean() > 0.97 and (scores[300:] < 0.5).mean() > 0.97


def test_a_long_labelled_text_is_learned_from_to_its_end():
    text = "the of and to in " * 150_000 + "grobnik"
    long = toxicity.LabelledTexts(*toxicity._buffer([text]), np.array([True]), np.array([0]), np.array([2]))
    counts = np.zeros((2 * toxicity.COUNT_PARTS + 1, toxicity.BUCKETS), int)
    long.count_into(counts)
    last, _ = toxicity.word_features(*toxicity._buffer(["grobnik"]))
    assert long.is_long() and (counts[5, last] == 1).all() and counts.max() == 1


def test_a_missed_toxic_text_counts_as_much_as_a_lost_clean_one():
    toxic = np.array([False, False, True, True, False, True])
    assert 1 < toxicity._threshold(np.arange(6.0), toxic) < 2


def test_every_part_holds_its_share_of_a_small_group():
    group = np.array([0] * 90 + [1] * 10)
    part = toxicity._even_parts(group, 5)
    assert np.bincount(part[group == 1]).tolist() == [2] * 5 and np.bincount(part[group == 0]).tolist() == [18] * 5


def test_a_long_text_is_scored_to_its_end():
    rows = list(_documents(600, 1))
    network = toxicity.train([t for _, t, _, _ in rows], np.array([bool(x) for *_, x in rows]), [x for _, _, x, _ in rows])
    clean = "the of and to in " * 150_000
    data, bounds = toxicity._buffer([clean + "grobnik", clean])
    assert (network.scores(data, bounds) >= 0.5).tolist() == [True, False]


def test_language_on_unseen_documents(spark):
    docs = spark.createDataFrame([row[:3] for row in _documents(200, 3)], "doc_id long, text string, lang string")
    network = language_id.train_on_languages(docs)
    fresh = [row[:3] for row in _documents(100, 4)] + [(900, None, "und"), (901, "12 !", "und"), (902, "", "und")]
    frame = spark.createDataFrame(fresh, docs.schema)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(frame, network).collect()}
    assert np.mean([got[i] == lang for i, _, lang in fresh]) > 0.95
    assert got[900] == got[901] == got[902] == "und"
    assert language_id.drop_undetermined(frame, network).count() == 100


def test_neighbours_are_nearly_those_of_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 16)).astype(np.float32)
    vectors[1000:1040] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3020, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=10, shard_vectors=1000, block_queries=60).collect()
    exact = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    hits = total = 0
    for query in range(0, 3000, 20):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        best = sorted((i for i in range(3000) if i != query), key=lambda i: (-exact[query, i], i))[:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r["score"] - exact[query, r["vec_id"]]) < 1e-9 for r in own)
        hits, total = hits + len({r["vec_id"] for r in own} & set(best)), total + 10
    assert hits / total >= 0.9
    assert not {r["vec_id"] for r in found} & {i for i, _ in odd}


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="page">
<header><h1>Site name</h1><p>Your daily source of news.</p></header><nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site better for all our readers.</p></div>
<main><article><h1>A &amp; B</h1><p>First   paragraph<br>goes on.<p>Short.</p><script>var x = "<p>no</p>";</script>
<form><p>Sign up for our letter.</p><input name=a></form><p>Last <b>bold</b> words &lt;here&gt;.</p></article></main>
<aside><p>Related stories that have many words in them too.</p></aside>
<section id="comments"><h2>Comments</h2><p>I agree with every single word of this article, thank you.</p></section>
<footer><p>&copy; Site name, all rights reserved.</p></footer></body></html>"""


def test_page_text_is_the_article_alone(spark):
    expected = "A & B\n\nFirst paragraph goes on.\n\nShort.\n\nLast bold words <here>."
    assert main_text(PAGE) == expected
    plain = "<body><div id=menu><a href=x>Home</a> <a href=y>About</a></div><div><p>A long first sentence about the matter at hand.</p><p>Yes.</p><p>And another long sentence follows it here.</p></div>"
    assert main_text(plain).split("\n\n")[1] == "Yes."
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>cut off in a t"), (5, "u", "<div>" * 3000 + "<")]
    got = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 5 and got[1]["text"] == expected and got[2]["text"] == "" and got[2]["n_chars"] == 0


def test_an_element_without_end_tag_does_not_hide_the_article():
    text = "The council met on Monday and agreed on a new plan for the old harbour."
    for odd in ("<svg/>", "<math />", "<datalist><option>A<option>B</datalist>", "<svg><path d=x>", "<video src=x>", "<svg><title/><path/></svg>", "<script>'<p>'</script >"):
        assert main_text(f"<main>{odd}<p>{text}</p><p>{text}</p></main>") == f"{text}\n\n{text}", odd
    inside = "<button>Share <b>this</b></button><svg><g><text>x</text></g></svg><noscript><div><p>Turn scripts on.</p></div></noscript><select><option>A<option>B</select>"
    assert main_text(f"<main><p>The council met {inside}on Monday.</p></main>") == "The council met on Monday."


def test_words_are_read_to_their_last_byte():
    def features(*texts):
        return toxicity.word_features(*toxicity._buffer(list(texts)))

    for word in ("x" * 30, "x" * 100, "語" * 40, "é" * 13):
        found, bounds = features(word, word + "y", word[:-1] + "z")
        parts = [found[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        assert parts[0] != parts[1] and parts[0] != parts[2] and parts[1] != parts[2]
    whole, _ = features("short " + "é" * 25 + " end")
    assert len(whole) == 5  # 50 bytes are read as three words


def test_parts_of_a_long_text_begin_and_end_between_words():
    text = "ab cdef, " * 300_000 + "x" * 3_000_000 + " last"
    data, bounds = toxicity._buffer([text])
    parts, _ = toxicity._parts(data, bounds)
    assert parts[0][0] == 0 and parts[-1][1] == len(data)
    for (_, stop), (start, _) in zip(parts, parts[1:]):
        assert start < stop and not toxicity._LETTER[data[[start - 1, stop - 1]]].any()
