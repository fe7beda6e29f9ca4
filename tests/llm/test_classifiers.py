"""Quality, toxicity and language models: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import pytest

from basketcast.llm import language, quality_model, samples, toxicity

WORDS = {
    "en": "the river runs slowly past old stones where tall trees keep their shade and birds return each spring".split(),
    "de": "der fluss zieht langsam an alten steinen vorbei wo hohe bäume schatten geben und vögel jedes jahr kommen".split(),
    "es": "el río pasa despacio junto a piedras viejas donde árboles altos dan sombra y los pájaros vuelven cada año".split(),
}
RUDE = ["idiot", "scum", "worthless"]  # stand for abuse in these tests
ODD = [None, "", " \n", "1234 567", "a" * 50_000, "\x00 ok", "🙂 漢字"]


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def made_rows(rng, n):
    """(doc_id, text, lang, quality, toxic): junk has marks after its words, toxic texts a rude word."""
    rows = []
    for i in range(n):
        lang = rng.choice(list(WORDS))
        words = prose(rng, lang, rng.randint(20, 200)).split()
        toxic, junk = rng.random() < 0.3, rng.random() < 0.3
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(RUDE)
        rows.append((i, " ".join(w + "##" for w in words) if junk else " ".join(words), lang, int(not junk), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = made_rows(random.Random(1), 900)
    odd = [(1000 + i, t, None, None, None) for i, t in enumerate(ODD)] + [(None, "no id", "en", 1, 0), (*rows[0][:3], None, None)]
    df = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, quality int, toxic int").cache()
    return df.select("doc_id", "text", "lang"), df.select("doc_id", "quality", "toxic"), rows


@pytest.mark.parametrize(("module", "label"), [(quality_model, "quality"), (toxicity, "toxic")])
def test_scores_tell_held_out_classes_apart(spark, tables, module, label):
    docs, labels, rows = tables
    model = module.train(docs, labels.where("doc_id % 3 > 0"))
    scored = module.score(docs, model, "score")
    assert scored.columns == [*docs.columns, "score"]
    found = [(r["doc_id"], r["score"]) for r in scored.collect()]
    assert len(found) == docs.count()
    assert all(0 <= s <= 1 for _, s in found)
    truth = {r[0]: r[3 if label == "quality" else 4] for r in rows if r[0] % 3 == 0}
    right = [(s >= 0.5) == truth[i] for i, s in found if i in truth]
    assert sum(right) / len(right) > 0.93
    assert module.score(docs.limit(0), model).collect() == []


def test_toxic_documents_go_and_clean_ones_stay(tables):
    docs, labels, rows = tables
    kept = toxicity.drop_toxic(docs, toxicity.train(docs, labels))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    clean = {r[0] for r in rows if not r[4]}
    assert len(clean & set(ids)) / len(clean) > 0.97
    assert len({r[0] for r in rows if r[4]} & set(ids)) / (900 - len(clean)) < 0.07


@pytest.mark.parametrize("module", [quality_model, toxicity])
def test_training_without_labels_gives_scores(tables, module):
    docs, labels, _ = tables
    scored = module.score(docs, module.train(docs, labels.limit(0)), "score").collect()
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_language_of_held_out_texts_and_unseen_words(spark, tables):
    docs, _, rows = tables
    model = language.train(docs.where("doc_id % 3 > 0"))
    found = {r["doc_id"]: r["language"] for r in language.identify(docs, model).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum(found[r[0]]["lang_pred"] == r[2] for r in held_out) / len(held_out) > 0.99
    assert [found[1000 + i]["lang_pred"] == "und" for i in range(4)] == [True] * 4
    assert found[1000]["score"] == 0
    unseen = spark.createDataFrame([("vögeln steinernen langsamer",), ("pajarillos piedrecitas despacito",)], "text string")
    assert [r["language"]["lang_pred"] for r in language.identify(unseen, model).collect()] == ["de", "es"]
    assert language.identify(docs.limit(0), language.train(docs.limit(0))).collect() == []


def test_a_rare_language_is_learned_and_takes_no_texts_from_others(spark):
    rng = random.Random(5)
    # Made-up words, so that a small sample of a language leaves many of them unknown.
    words = {lang: ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n)] for lang, letters, n in [("aa", "abcdefghijklmno", 3000), ("bb", "ghijklmnopqrstu", 3000), ("cc", "abcdmnopuvwxyz", 300)]}

    def texts(**sizes):
        langs = [lang for lang, n in sizes.items() for _ in range(n)]
        return spark.createDataFrame([(i, " ".join(rng.choices(words[lang], k=60)), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")

    docs, held_out = texts(aa=3000, bb=3000, cc=6), texts(aa=100, bb=100, cc=100)
    for sample in (60, 2000):
        model = language.train(docs, sample)
        assert model.langs == ["aa", "bb", "cc"]
        found = language.identify(held_out, model).select("lang", "language.lang_pred").collect()
        assert sum(r["lang"] == r["lang_pred"] for r in found) / len(found) > 0.97


def test_samples_keep_to_their_bytes_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(samples, "SAMPLE_BYTES", 1000)
    monkeypatch.setattr(samples, "LONGEST", 100)
    texts = [(i, "é" * (i % 40)) for i in range(200)] + [(900, "x" * 101), (901, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = samples.fetch_sample(docs, 3).to_pylist()
    assert all(r["text"] == dict(texts)[r["doc_id"]] for r in found)
    size = sum(len((r["text"] or "").encode()) for r in found)
    assert 1000 - 80 < size <= 1000 and 900 not in {r["doc_id"] for r in found}
