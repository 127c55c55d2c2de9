from collections import Counter, defaultdict

from lease_analytics.llm import sharding


def test_even_shards_keep_links_together(spark):
    """A third of the rows share one link, two hundred small groups share others, the rest are alone."""
    links = [1] * 1000 + [10 + k for k in range(200) for _ in range(5)] + [None] * 600 + [10_000 + k for k in range(403)]
    rows = spark.createDataFrame(list(enumerate(links)), "row long, link long")
    found = sharding.assign_shards(rows, 7).collect()
    assert sorted(r["row"] for r in found) == list(range(len(links)))
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    groups = defaultdict(Counter)
    for r in found:
        if links[r["row"]] and 10 <= links[r["row"]] < 10_000:
            groups[links[r["row"]]][r["shard"]] += 1
    together = sum(max(g.values()) for g in groups.values())
    assert together >= 0.9 * 1000


def test_fewer_rows_than_shards(spark):
    rows = spark.createDataFrame([(5, 1), (6, 1), (9, None)], "row long, link long")
    found = sharding.assign_shards(rows, 40).collect()
    assert sorted(r["row"] for r in found) == [5, 6, 9] and len({r["shard"] for r in found}) == 3
    assert {r["slot"] for r in found} == {0}


def shards_by_link(spark, links, shards):
    rows = spark.createDataFrame(list(enumerate(links)), "row long, link long")
    found = sharding.assign_shards(rows, shards).collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == len(links) and max(sizes.values()) - min(sizes.values()) <= 1
    groups = defaultdict(set)
    for r in found:
        groups[links[r["row"]]].add(r["shard"])
    return groups


def test_groups_up_to_a_whole_shard_stay_together(spark):
    """Shards of 200 rows; groups of a whole shard, half a shard and pairs."""
    links = [1] * 200 + [2] * 100 + [3] * 100 + [10 + k // 2 for k in range(100)] + [None] * 500
    groups = shards_by_link(spark, links, 5)
    assert all(len(shards) == 1 for link, shards in groups.items() if link is not None)


def test_small_groups_unite_though_every_row_is_linked(spark):
    groups = shards_by_link(spark, [k // 2 for k in range(6000)], 5)
    assert sum(len(shards) == 1 for shards in groups.values()) >= 0.97 * 3000


def test_shards_admit_what_leaves_them():
    assert sharding.admitted_shares({(0, 1): 10, (1, 0): 10}, [0, 0]) == [1.0, 1.0]
    assert sharding.admitted_shares({(0, 1): 10}, [0, 5]) == [1.0, 0.5]
