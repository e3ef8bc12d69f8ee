"""The mix of sources: targets, copies and even shards, on made-up texts."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cardlens.llm import source_mixing


def _docs(spark):
    """Sources of very different sizes, with one long document, empty ones and repeated rows."""
    rows = [(i, ("hot", "b", None, "tiny")[0 if i % 3 else i // 3 % 4], "w " * (1 + i * 7 % 40), 1) for i in range(1500)]
    rows += [(5000, "b", "long " * 3000, 1), (5001, "b", None, 1), (5002, "void", "", 1), (5003, "b", "same row", 1), (5003, "b", "same row", 1)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, target int")


def test_sources_come_near_their_targets(spark):
    mixed = source_mixing.mix_sources(_docs(spark), block_words=500, shard_blocks=4)
    rows = mixed.collect()
    assert len(rows) == 1505 and mixed.columns == ["doc_id", "source", "text", "size", "source_size", "target", "places"]
    sizes, taken, targets = Counter(), Counter(), {r.source: r.target for r in rows}
    for r in rows:
        assert r.size == len((r.text or "").split()) and len(r.places) <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * len(r.places)
    assert all(r.source_size == sizes[r.source] for r in rows)
    order = ["b", "hot", "tiny", "void", None]
    full = [s for s in order if targets[s] == 3 * sizes[s]]
    level = {targets[s] / (5, 2, 1)[k % 3] for k, s in enumerate(order) if s not in full}
    assert full == ["b", "void"] and max(level) - min(level) < 1e-6 and abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 20 for s in order)
    again = source_mixing.mix_sources(_docs(spark).repartition(5), block_words=500, shard_blocks=4).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_blocks_are_dealt_once_and_evenly(spark):
    quotas = spark.createDataFrame([(0, 600), (1, 150), (2, 1), (3, 0), (4, 49)], "source_no long, n long")
    dealt = source_mixing.deal_blocks(quotas, shard_blocks=50).collect()
    assert sorted((r.source_no, r.number) for r in dealt) == [(s, k) for s, n in ((0, 600), (1, 150), (2, 1), (4, 49)) for k in range(n)]
    shards = defaultdict(Counter)
    for r in dealt:
        shards[r.shard][r.source_no] += 1
    assert [sum(c.values()) for c in shards.values()] == [50] * 16
    assert all(25 <= c[0] <= 48 for c in shards.values())


def test_draws_follow_the_hypergeometric_mean_and_spread(spark):
    quotas = spark.createDataFrame([(0, 20), (1, 30)], "source_no long, n long")
    left = [source_mixing.deal_blocks(quotas, 25, seed).where("shard = 0 AND source_no = 0").count() for seed in range(25)]
    assert 8.8 <= sum(left) / 25 <= 11.2 and 4 < len(set(left)) + 1 and min(left) >= 3 and max(left) <= 17


def test_empty_tables_mix_to_nothing(spark):
    docs = _docs(spark)
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0
    blank = source_mixing.mix_sources(docs.withColumn("text", F.lit(None).cast("string")))
    assert blank.where("target <> 0 OR size <> 0").count() == 0 and blank.count() == 1505
    assert source_mixing.mixed_documents(source_mixing.mix_sources(docs)).where("size IS NULL").count() == 0
