import random

from tsforge.llm import language

WORDS = {"xa": ["the", "and", "with", "house", "bring"], "xb": ["über", "und", "nicht", "haus", "straße"],
         "xc": ["они", "дом", "хорошо", "привет"]}


def made_up_rows(seed, count):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice(list(WORDS))
        text = " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randrange(2, 60)))
        rows.append((i, text.upper() if rng.random() < 0.2 else text, lang))
    return rows


def test_held_out_texts_are_recognised(spark):
    schema = "doc_id long, text string, lang string"
    labelled = spark.createDataFrame(made_up_rows(1, 300) + [(900, None, "xa"), (901, "the", None)], schema)
    rows = made_up_rows(2, 200)
    odd = [(500, None), (501, ""), (502, "12 -- !"), (503, "the " * 30000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows] + [(*r, 0) for r in odd], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in language.identify_languages(docs, labelled).collect()}
    assert len(got) == 204
    assert sum(got[i].lang_pred == lang for i, _, lang in rows) >= 198
    assert [got[i].lang_pred for i in (500, 501, 502, 503)] == ["und", "und", "und", "xa"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_far_texts_are_rejected(spark):
    schema = "doc_id long, text string, lang string"
    labelled = spark.createDataFrame(made_up_rows(1, 300), schema)
    docs = spark.createDataFrame([(1, "ζζζ ωωψ ξξξ"), (2, " ".join(WORDS["xa"] * 5))], "doc_id long, text string")
    assert [r.rejected for r in language.identify_languages(docs, labelled).orderBy("doc_id").collect()] == [True, False]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "the")], "doc_id long, text string")
    assert language.identify_languages(docs, none).first().lang_pred == "und"
    assert language.identify_languages(none, none).count() == 0
