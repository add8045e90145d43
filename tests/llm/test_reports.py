"""The jobs over a folder of tables, compared with plain Python over the same rows."""

import hashlib
import zlib

import pytest

from tests.llm import test_decontamination, test_language, test_near_duplicates, test_personal_data, test_repeated_passages
from tests.llm import test_secrets, test_toxicity
from tsforge.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def joined(spans):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


@pytest.fixture
def stored(spark, tmp_path):
    def store(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return store


def test_contamination_report(spark, stored):
    docs, items = test_decontamination.made_up_tables()
    folder = stored(documents=(docs, "doc_id long, text string"), benchmark=(items, "item_id int, text string"))
    found = {tuple(r) for r in queries.contamination_report(spark, folder).collect()}
    assert found == {(doc, n, len(hit), len(names), sha(",".join(names)), bool(hit))
                     for doc, (n, hit, names) in test_decontamination.brute_force(docs, items).items()}


def test_repeated_passage_report(spark, stored):
    rows = test_repeated_passages.made_up_rows()
    found = queries.repeated_passage_report(spark, stored(documents=(rows, "doc_id long, text string"))).collect()
    assert {tuple(r) for r in found} == {(doc, n, gone, sha(kept)) for doc, n, gone, kept in test_repeated_passages.brute_force(rows, 50)}


def test_near_duplicate_report(spark, stored):
    rows = test_near_duplicates.made_up_rows()
    found = queries.near_duplicate_report(spark, stored(documents=(rows, "doc_id long, text string"))).collect()
    assert {tuple(r) for r in found} == test_near_duplicates.brute_force(rows)


@pytest.mark.parametrize("job,module,kinds", [
    (queries.personal_data_report, test_personal_data, ["email", "ip", "card", "phone"]),
    (queries.secret_report, test_secrets, ["assign", "access", "hex"]),
])
def test_span_reports(spark, stored, job, module, kinds):
    found = job(spark, stored(documents=(list(enumerate(module.TEXTS)), "doc_id long, text string"))).collect()
    assert len(found) == len(module.TEXTS)
    for row in found:
        base = module.base(module.TEXTS[row.doc_id])
        assert [row[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in base) for k in kinds]
        assert row.base_sha256 == sha(joined(base))
        assert {joined([s]) for s in base} <= set(row.spans.split(","))


def test_languages_are_learned_from_three_folds_only(spark, stored):
    rows = test_language.made_up_rows(5, 400)
    # held-out rows carry a language that nothing may be learned from
    told = [(i, t, "held" if remainder(i, 4) == 2 else lang) for i, t, lang in rows]
    found = {r.doc_id: r for r in queries.document_languages(spark, stored(documents=(told, "doc_id long, text string, lang string"))).collect()}
    assert all(r.held_out == (remainder(i, 4) == 2) for i, r in found.items())
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 392


def test_toxicity_is_learned_from_four_folds_only(spark, stored):
    rows = test_toxicity.made_up_rows(1, 500)
    # the labels of held-out rows are turned around
    labels = [(i, 1 - y if remainder(i, 5) == 0 else y) for i, _, y in rows]
    folder = stored(documents=([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string"), labels=(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert all(r.held_out == (remainder(i, 5) == 0) and r.predicted == (r.score >= 0.5) for i, r in found.items())
    assert sum(found[i].predicted == (i % 4 == 0) for i, _, _ in rows) >= 490 and found[900].predicted == 0
