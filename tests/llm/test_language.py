import random

import pytest

from ledgerlake.llm import language

WORDS = {
    "en": "the and of to in that was with for this from have they which would there their water people".split(),
    "de": "der und die nicht ein von mit auch sich werden wir durch über schon Straße müssen zwischen".split(),
    "fr": "le et les des une dans pour que qui avec être cette nous leur était même où déjà".split(),
}


def sentences(lang, n, seed, words=30):
    rng = random.Random(f"{lang}{seed}")
    return [" ".join(rng.choice(WORDS[lang]) for _ in range(words)) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, lang) for lang in WORDS for t in sentences(lang, 60, 1)] + [(None, "en"), ("some text", None), ("", "fr"), ("42", "de")]
    return language.fit(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string"))


def test_held_out_texts_get_their_language(spark, model):
    rows = [(t, lang) for lang in WORDS for t in sentences(lang, 40, 2, words=8)]
    got = language.predict(spark.createDataFrame(rows, "text string, lang string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(rows)
    assert not any(r.rejected for r in got) and all(0 < r.score <= 1 for r in got)


def test_texts_of_no_known_language_are_rejected(spark, model):
    rows = [(None,), ("",), (" \n",), ("12 + 34 = 46!",), ("水は山から海へ流れる",), ("the water " * 40_000,)]
    got = language.predict(spark.createDataFrame(rows, "text string"), model).collect()
    assert [r.lang_pred for r in got[:4]] == ["und"] * 4 and {r.score for r in got[:4]} == {0.0}
    assert [r.rejected for r in got] == [True] * 5 + [False]
    assert got[5].lang_pred == "en"


def test_fit_does_not_depend_on_partitions(spark):
    rows = [(i, t, lang) for lang in WORDS for i, t in enumerate(sentences(lang, 20, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    a, b = language.fit(docs.coalesce(1)), language.fit(docs.repartition(5))
    assert a.languages == b.languages and a.centroids == pytest.approx(b.centroids, abs=1e-5)


def test_limit_of_rejection_comes_from_all_pieces(spark):
    texts = sentences("en", 150, 4, words=150)
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.fit(docs, language.Settings(rejected=0.0, margin=1.0))
    pieces = [" ".join(t.split()[i:i + 3]) for t in texts for i in range(0, len(t.split()), 3)]
    reached = language.nearness(pieces, model.idf, model.centroids).max(axis=1)
    assert model.floors[0] == pytest.approx(reached[reached > 0].min(), abs=1e-5)
    assert len(pieces) == 7500 and reached.reshape(150, 50)[:, :20].min() > model.floors[0] + 1e-4  # lower than all early pieces


def test_without_labels_nothing_is_known(spark):
    none = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    rows = spark.createDataFrame([("a text", 7)], "text string, score int")
    assert [(r.lang_pred, r.rejected, r.score) for r in language.predict(rows, none).collect()] == [("und", True, 0.0)]
    assert language.predict(rows.limit(0), none).count() == 0


def test_repeated_rows_count_once_in_the_sample(spark):
    rows = [(i, t, "en") for i, t in enumerate(sentences("en", 30, 5))]
    schema = "doc_id long, text string, lang string"
    once = spark.createDataFrame(rows, schema)
    often = once.unionByName(spark.range(10_000).selectExpr("7L doc_id", f"'{rows[7][1]}' text", "'en' lang"))
    settings = language.Settings(sample=50)
    a, b = language.fit(once, settings), language.fit(often, settings)
    assert a.languages == b.languages and a.centroids.shape == b.centroids.shape


def test_predictions_equal_a_plain_loop(spark, model):
    def weights(text):
        words = "".join(c if c.isalpha() or ord(c) > 127 else " " for c in text.lower()).encode().split()
        data, counts = b" " + b" ".join(words) + b" ", {}
        for n in (2, 3, 4):
            for i in range(len(data) - n + 1):
                bucket = ((int.from_bytes(data[i:i + n], "big") * 2654435761 + n * 40503) % 2**32) >> 19
                counts[bucket] = counts.get(bucket, 0) + 1
        return {b: c ** 0.5 * model.idf[b] for b, c in counts.items()}

    texts = [t for lang in WORDS for t in sentences(lang, 5, 6, words=6)] + ["über die Straße, and back!"]
    got = language.predict(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    for r in got:
        w = weights(r.text)
        size = sum(x * x for x in w.values()) ** 0.5
        cosines = [sum(x * c[b] for b, x in w.items()) / size for c in model.centroids]
        best = max(range(len(cosines)), key=cosines.__getitem__)
        assert r.lang_pred == model.languages[best] and r.score == pytest.approx(cosines[best], abs=1e-4)
