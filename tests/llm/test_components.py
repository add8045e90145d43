import random

from tsforge.llm.components import connected_components


def plain_roots(links):
    root = {}

    def find(i):
        while root.setdefault(i, i) != i:
            i = root[i]
        return i

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(i, find(i)) for i in root if find(i) != i}


def test_components_of_stars_paths_and_loose_links(spark):
    rng = random.Random(3)
    links = [(5000, i) for i in range(1000, 1600)]  # the node with most links is the largest of its component
    links += [(i, 1) for i in range(2000, 2600)]
    links += [(i, i + 1) for i in range(3000, 3040)] + [(3040, 4000)]
    links += [(rng.randrange(6000, 6200), rng.randrange(6000, 6200)) for _ in range(120)]
    links += [(7, 7), (None, 8), (9, None), (3000, 3001)]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_roots(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_few_links_take_few_tasks(spark):
    kept = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    context = spark.sparkContext
    links = spark.createDataFrame([(i, i + 1) for i in range(6)], "a long, b long").coalesce(1)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        context.setJobGroup("few links", "components of a short path")
        assert connected_components(links).count() == 6
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in kept.items():
            spark.conf.set(key, value)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("few links") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
    assert tasks < 1500, tasks
