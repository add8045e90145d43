import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from tsforge.llm import secrets
from tsforge.llm.spans import match_spans

# All credentials in this file are made up for the tests.
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
TEXTS = [
    None, "", "nothing here", 'é token = "ab12cd34" x', "PassWord:short", "password=token=abcdefgh", "secret: token: abcdef",
    "api_key='zz..==--' APIKEY: \"abc\" apikey =q1w2e3r4", "AKIA" + "B" * 15, "AKIA" + "B" * 16 + "c", "xAKIAAKIA" + "1" * 12,
    "a" * 23, "a" * 24 + "g", "漢字 " + "0f" * 30 + " token:" + "9e" * 20, "token " * 5000 + "= abcdefg",
    "key Zk3vQ9xT1mBw7LpR5sYh2NdC8fGj end", "sample Zk3vQ9xT1mBw7LpR5sEXAMPLE8fGj", "a-long-name-with-many-many-parts", "q" * 60000,
]


def base(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(k, a, b) for a, _, b, k in sorted(found)]


def test_known_formats_equal_plain_search(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, known int")
    got = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in got[i].known] == base(text), text
        assert set(base(text)) <= {tuple(s) for s in got[i].spans}
    found = {i for i, r in got.items() for s in r.spans if s.kind == "random"}
    assert found == {TEXTS.index("key Zk3vQ9xT1mBw7LpR5sYh2NdC8fGj end")}


def test_random_keys_of_every_class_are_found_and_long_words_are_not(spark):
    rng, low, digits = random.Random(5), string.ascii_lowercase, string.digits
    alphabets = {"digits": digits, "hex": digits + "ABCDEF", "lower": low, "upper": low.upper(), "letters": string.ascii_letters,
                 "lower and digits": low + digits, "all": string.ascii_letters + digits, "base64": string.ascii_letters + digits + "+/"}
    rows = [(f"{name} {size}", "".join(rng.choices(signs, k=size))) for name, signs in alphabets.items()
            for size in (20, 24, 40) for _ in range(200)]
    words = """internationalization Donaudampfschifffahrtsgesellschaft counterrevolutionaries Geschwindigkeitsbegrenzung
        anticonstitutionnellement some-long-file-name-of-2019 some_function_name_here Rechtsschutzversicherungsgesellschaften
        otorrinolaringologista Verkehrsinfrastrukturfinanzierungsgesellschaft getElementsByClassName 2019-01-31-2020-02-28
        desproporcionadamente uncharacteristically bundesausbildungsfoerderungsgesetz2019""".split()
    docs = spark.createDataFrame([(i, f"see {v} there") for i, (_, v) in enumerate(rows + [("word", w) for w in words])],
                                 "doc_id long, text string")
    hits = {r.doc_id for r in secrets.find_secrets(docs).collect() if r.spans}
    recall = Counter(name for i, (name, _) in enumerate(rows) if i in hits)
    assert {name: recall[name] for name, _ in rows if recall[name] < 0.85 * 200} == {}
    assert [w for i, w in enumerate(words, len(rows)) if i in hits] == []


def test_entropy_equals_counting_every_window(spark):
    values = ["abc", "a" * 20, "abcdefghijklmnopqrst", "aab3" * 9 + "zyxw" * 8, "Zk3vQ9xT1mBw7LpR5sYh2NdC8fGj", "ab" * 30 + "c"]

    def entropy(part):
        return -sum(n / len(part) * math.log2(n / len(part)) for n in Counter(part).values())

    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.highest_entropy(F.col("v"))).collect()
    for value, best in got:
        want = max([entropy(value[i:i + 20]) for i in range(len(value) - 19)] or [0])
        assert abs(best - want) < 1e-9, value


def test_spans_count_code_points(spark):
    row = spark.createDataFrame([("\U0001f600é12 漢 3",)], "t string").select(match_spans(F.col("t"), "[0-9]+").alias("s")).first()
    assert [(s.start, s.end, s.value, s.before) for s in row.s] == [(2, 4, "12", "\U0001f600é"), (7, 8, "3", " 漢 ")]


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
