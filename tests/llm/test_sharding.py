from pyspark.sql import functions as F

from tsforge.llm import queries, sharding


def test_permutation_and_its_inverse(spark):
    for n in (1, 2, 3, 5, 7, 12, 50, 101, 1000, 4097):
        places = [r.p for r in spark.range(n).select(sharding.permuted(F.col("id"), n, 9).alias("p")).collect()]
        assert sorted(places) == list(range(n))
        shard, slot = sharding.shard_place(F.col("id"), n, 3, 9)
        back = spark.range(n).select("id", sharding.row_at(shard, slot, n, 3, 9).alias("b"))
        assert back.where("id <> b").count() == 0
        assert n < 50 or sum(a == b for a, b in enumerate(places)) < 10


def test_row_count_beyond_32_bits(spark):
    n = (1 << 40) + 7
    numbers = spark.range(n - 50, n).select("id", sharding.permuted(F.col("id"), n, 1).alias("p"))
    rows = numbers.select("id", "p", sharding.permuted(F.col("p"), n, 1, back=True).alias("b")).collect()
    assert all(0 <= r.p < n and r.b == r.id for r in rows) and len({r.p for r in rows}) == 50


def dealt(rows, **options):
    return {(r.doc_id, r.text): (r.shard, r.slot) for r in sharding.deal_into_shards(rows, 4, **options).collect()}


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = [(i * 5, f"t{i}", "x") for i in range(2503)] + [(None, None, "y"), (None, "a", "y"), (5, "again", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    places = dealt(table, ties=["text"])
    slots = [sorted(slot for shard, slot in places.values() if shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert dealt(table.orderBy(F.desc("text")).repartition(7), ties=["text"]) == places
    assert dealt(table, ties=["text"], seed=1) != places
    assert sharding.deal_into_shards(table.where("false")).count() == 0


def test_written_shards_hold_the_rows_in_order(spark, tmp_path):
    table = sharding.deal_into_shards(spark.range(500).select(F.col("id").alias("doc_id")), 3)
    folder = str(tmp_path / "shards")
    sharding.write_shards(table, folder)
    assert sorted(spark.read.parquet(folder).select(*table.columns).collect()) == sorted(table.collect())


def test_document_report(spark, tmp_path):
    texts = [None, "", "é", "ab"] + ["copy"] * 20
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.sharded_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r["size"] for r in rows[:5]] == [1, 1, 3, 3, 5]
    assert [r.text_crc32 for r in rows[:2]] == [0, 0] and len({r.text_crc32 for r in rows}) == 4
    assert [sum(r.shard == s for r in rows) for s in range(8)] == [3] * 8
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}
