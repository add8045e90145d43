import re

from pyspark.sql import functions as F

from tsforge.llm import personal_data as pd
from tsforge.llm.spans import match_spans

# All persons, addresses and numbers in this file are made up for the tests.
TEXTS = [
    None, "", "no data", "é mail a.b%c@host-1.example.com, x@y z@y.", "a@b.c_d@e.f@g.h", "a@b", "@b.c", "10.0.0.255 and 256.1.1.1",
    "1.2.3.4.5.6.7.8.9", "001.002.003.0004", "card 4111 1111 1111 1111!", "4111-1111-1111-1112", "4111  1111 1111 1111",
    "5500005555555559 5500005555555559", "0" * 13, "0" * 20, "7" * 40000, "+1 (017) 555-7713 now", "+351-21 000 00", "+1 (2) 3",
    "+12345678901234567890", "漢\U0001f600 +44 20 7946 0958", "a." * 30000 + "b@c" + ".d" * 20000, "1 " * 30000, "1.1-" * 9000,
    "phone 017 555 7713", "from John Smith", "on 2024-01-31", "chapter 12.34.56",
]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def base(text):
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_strict_formats_equal_plain_search(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, known int")
    got = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in got[i].known] == base(text), (text or "")[:80]
        assert set(base(text)) <= {tuple(s) for s in got[i].spans}


def test_agreeing_labelers_add_spans(spark):
    rows = [f"call 0{i} 555 77{i:02d} or phone (017) 555-77{i:02d}" for i in range(10, 40)]
    rows += [f"name {'José Muñoz' if i % 2 else 'Maria Costa'}{chr(97 + i % 26)}" for i in range(30)]
    rows += [f"page {i}.{i}.{i} Then Again" for i in range(10, 70)]
    rows += [f"mail user{i}@example.com" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: {s.kind for s in r.spans} for r in pd.find_personal_data(docs).collect()}
    assert all("number" in got[i] for i in range(30))
    assert all(got[i] == {"name"} for i in range(30, 60))
    assert all(got[i] == set() for i in range(60, 120))


def test_names_may_have_any_letters(spark):
    names = ["José García", "Jürgen Müller", "Anna Müller", "Karl Schröder", "Élodie Lefèvre", "João Conceição"]
    docs = spark.createDataFrame([(n, f"é name {n}, ça") for n in names], "name string, text string")
    for name, found in docs.select("name", match_spans(F.col("text"), pd.NAME)).collect():
        assert [s.value for s in found] == [name]


def test_reliable_labelers_outweigh_a_random_one():
    votes = {(1, 1, 1): 45.0, (1, 1, -1): 45.0, (-1, -1, 1): 45.0, (-1, -1, -1): 45.0, (1, -1, 1): 2.0, (-1, 1, -1): 2.0}
    truth = pd.estimate_labels(votes)
    assert truth[1, 1, -1] > 0.9 and truth[-1, -1, 1] < 0.1


def test_empty_table(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_known_names_can_be_given(spark):
    rows = [f"then Zorvan Kolti{chr(97 + i % 26)} left" for i in range(30)] + [f"mr Anna Costa{chr(97 + i % 26)}" for i in range(30)]
    rows += [f"page Grand Hotel{chr(97 + i % 26)}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")

    def named(**names):
        return {r.doc_id for r in pd.find_personal_data(docs, **names).collect() if r.spans}
    assert named() == set(range(30, 60))
    assert named(given_names=["Anna", "Zorvan"]) == set(range(60))
