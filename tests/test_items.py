"""The seeded item generator: deterministic, seed-dependent and uniform."""

from __future__ import annotations

from folders import roots

from ledgerlens.plans import records

ROOT = roots("sf0.1", "sf0.01")[0]

# Chi-square critical value for 99 degrees of freedom at the 0.001 level.
CHI2_99_P001 = 148.23


def test_same_rows_under_any_partitioning(spark):
    a = records.item_generation(spark, ROOT)
    b = records.generate_items(
        spark.read.parquet(f"{ROOT}/item_feed.parquet").select("seq").repartition(7).orderBy("seq"), 0
    )
    assert sorted(a.collect()) == sorted(b.collect())


def test_shape_and_seed(spark):
    a = {r.seq: (r.name, r.id) for r in records.item_generation(spark, ROOT, seed=0).collect()}
    b = {r.seq: r.id for r in records.item_generation(spark, ROOT, seed=1).collect()}
    assert all(name == "name" + i and 0 <= int(i) <= 99 and str(int(i)) == i for name, i in a.values())
    assert sum(a[s][1] != b[s] for s in a) > 0.9 * len(a)


def test_uniform_over_ids(spark):
    df = records.item_generation(spark, ROOT)
    counts = {r.id: r["count"] for r in df.groupBy("id").count().collect()}
    n = sum(counts.values())
    expected = n / 100
    chi2 = sum((counts.get(str(i), 0) - expected) ** 2 / expected for i in range(100))
    assert chi2 < CHI2_99_P001
