"""Jobs over people, integer triples and the recorded item feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.items import invalid_reason, seeded_item_id, valid_item
from ledgerlens.functions.render import item_text, person_text, tuple_text
from ledgerlens.operators.ordered import Prefix, range_bucket, running
from ledgerlens.operators.windows import window_measures
from ledgerlens.sources.tables import read_existing, read_table

# Sequence numbers per bucket of a per-key running scan.
SEQ_BUCKET = 1 << 14
ADULT_AGE = 18


# People ---------------------------------------------------------------------

def adults_of(people: DataFrame) -> DataFrame:
    """People aged 18 or more (null ages dropped), rendered as Person lines."""
    kept = people.filter(F.col("age") >= F.lit(ADULT_AGE))
    return kept.select("name", "age", person_text(F.col("name"), F.col("age")).alias("text"))


def adults(spark: SparkSession, root: str) -> DataFrame:
    """Every person aged 18 or more, repeated rows kept, with its text line."""
    return adults_of(read_table(spark, root, "people"))


# Triples --------------------------------------------------------------------

def counted_triples(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "triples")
    return t.filter(F.col("f0").isNotNull() & F.col("f2").isNotNull())


def running_max_of(triples: DataFrame, carry: str = "first") -> DataFrame:
    """Per key ``f0`` in ``seq`` order, the largest ``f2`` so far.

    ``carry="first"`` keeps ``f1`` of the key's first row; ``carry="max_row"``
    takes ``f1`` from the earliest row holding the maximum.
    """
    if carry == "first":
        prefixes = [
            Prefix("_mx", "max", F.col("f2")),
            Prefix("_first", "min", F.struct(F.col("seq"), F.col("f1"))),
        ]
    elif carry == "max_row":
        prefixes = [Prefix("_best", "max", F.struct(F.col("f2"), -F.col("seq"), F.col("f1")))]
    else:
        raise ValueError(f"unknown carry {carry!r}")
    out = running(triples, ["f0"], ["seq"], range_bucket(F.col("seq"), SEQ_BUCKET), prefixes)
    if carry == "first":
        return out.select("seq", "f0", F.col("_first")["f1"].alias("f1"), F.col("_mx").alias("f2"))
    return out.select(
        "seq", "f0", F.col("_best")["f1"].alias("f1"), F.col("_best")["f2"].alias("f2")
    )


def running_max(spark: SparkSession, root: str) -> DataFrame:
    """Running maximum of ``f2`` per key, ``f1`` from the key's first row."""
    out = running_max_of(counted_triples(spark, root), "first")
    return out.withColumn("text", tuple_text(F.col("f0"), F.col("f1"), F.col("f2")))


def running_max_max_row(spark: SparkSession, root: str) -> DataFrame:
    """Running maximum of ``f2`` per key with ``f1`` of the earliest maximal row."""
    return running_max_of(counted_triples(spark, root), "max_row")


def triple_key_max(spark: SparkSession, root: str) -> DataFrame:
    """Final maximum of ``f2`` and counted rows per key."""
    return counted_triples(spark, root).groupBy("f0").agg(
        F.max("f2").alias("max_f2"), F.count(F.lit(1)).alias("rows")
    )


# Items ----------------------------------------------------------------------

def _items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_feed")


def valid_items(items: DataFrame) -> DataFrame:
    return items.filter(valid_item(F.col("name"), F.col("id")))


def item_feed_map(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded item unchanged, with its Item text line."""
    return _items(spark, root).select(
        "seq", "name", "id", item_text(F.col("name"), F.col("id")).alias("text")
    )


def item_feed_validate(spark: SparkSession, root: str) -> DataFrame:
    """Items that break the shape, with the first failing check."""
    reason = invalid_reason(F.col("name"), F.col("id"))
    return _items(spark, root).select("seq", "name", "id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def generate_items(seqs: DataFrame, seed: int = 0) -> DataFrame:
    """One seeded item per ``seq``: id uniform over 0..99, name 'name' + id.

    Other columns of ``seqs`` follow the three item columns unchanged.
    """
    item_id = seeded_item_id(seed, F.col("seq")).cast("string")
    rest = [c for c in seqs.columns if c != "seq"]
    return seqs.select(
        "seq", F.concat(F.lit("name"), item_id).alias("name"), item_id.alias("id"), *rest
    )


def item_generation(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """A seeded stand-in item for every recorded sequence number."""
    return generate_items(_items(spark, root).select("seq"), seed)


def item_id_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid recorded items per id."""
    return valid_items(_items(spark, root)).groupBy("id").agg(F.count(F.lit(1)).alias("count"))


def item_id_running_count(spark: SparkSession, root: str) -> DataFrame:
    """For each valid item, valid items with the same id up to its ``seq``."""
    v = valid_items(_items(spark, root))
    out = running(
        v, ["id"], ["seq"], range_bucket(F.col("seq"), SEQ_BUCKET),
        [Prefix("count", "count", F.lit(1))],
    )
    return out.select("seq", "id", F.col("count").cast("bigint").alias("count"))


def sliding_item_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid items per id in 5 s windows of emission time starting every second."""
    v = valid_items(_items(spark, root))
    return window_measures(
        v, "emitted_at", "5 seconds", "1 second", ["id"], {"count": ("count", None)}
    ).select("window_start", "window_end", "id", "count")



def split_item_feed(spark: SparkSession, root: str, valid_path: str, quarantine_path: str) -> None:
    """Write valid items to one table and the rest, with reasons, to a quarantine.

    Both tables are keyed by ``seq``; rows already present are skipped, so a
    rerun adds nothing.
    """
    from ledgerlens.operators.transactions import merge_new

    items = _items(spark, root)
    reason = invalid_reason(F.col("name"), F.col("id"))
    tagged = items.withColumn("reason", reason)
    outputs = (
        (tagged.filter(F.col("reason").isNull()).drop("reason"), valid_path),
        (tagged.filter(F.col("reason").isNotNull()).select("seq", "name", "id", "reason"),
         quarantine_path),
    )
    for rows, path in outputs:
        existing = read_existing(spark, path)
        merge_new(rows, existing, ["seq"]).write.mode("append").parquet(path)


# Reference SQL (DuckDB dialect) over ``people``, ``triples`` and ``item_feed``.

ADULTS_SQL = """
SELECT name, age, 'Person{name=''' || name || ''', age=' || age || '}' AS text
FROM people WHERE age >= 18
"""

_TRIPLES_W = "WINDOW w AS (PARTITION BY f0 ORDER BY seq ROWS UNBOUNDED PRECEDING)"

RUNNING_MAX_SQL = f"""
WITH r AS (
    SELECT seq, f0, first_value(f1) OVER w AS f1, max(f2) OVER w AS f2
    FROM triples WHERE f0 IS NOT NULL AND f2 IS NOT NULL {_TRIPLES_W}
)
SELECT seq, f0, f1, f2,
       '(' || f0 || ',' || coalesce(f1::VARCHAR, 'null') || ',' || f2 || ')' AS text
FROM r
"""

RUNNING_MAX_MAX_ROW_SQL = f"""
SELECT seq, f0, b.f1 AS f1, b.f2 AS f2 FROM (
    SELECT seq, f0, max({{'f2': f2, 'ns': -seq, 'f1': f1}}) OVER w AS b
    FROM triples WHERE f0 IS NOT NULL AND f2 IS NOT NULL {_TRIPLES_W}
)
"""

TRIPLE_KEY_MAX_SQL = """
SELECT f0, max(f2) AS max_f2, count(*)::BIGINT AS rows
FROM triples WHERE f0 IS NOT NULL AND f2 IS NOT NULL GROUP BY f0
"""

_VALID = "regexp_full_match(coalesce(id, ''), '(0|[1-9][0-9]?)') AND name = 'name' || id"

ITEM_FEED_MAP_SQL = """
SELECT seq, name, id,
       'Item{name=''' || coalesce(name, 'null') || ''', id=''' || coalesce(id, 'null') || '''}' AS text
FROM item_feed
"""

ITEM_FEED_VALIDATE_SQL = """
SELECT * FROM (
    SELECT seq, name, id,
           CASE WHEN id IS NULL THEN 'null_id'
                WHEN NOT regexp_full_match(id, '(0|[1-9][0-9]?)') THEN 'bad_id'
                WHEN name IS NULL THEN 'null_name'
                WHEN name <> 'name' || id THEN 'name_mismatch' END AS reason
    FROM item_feed
) WHERE reason IS NOT NULL
"""

ITEM_ID_COUNTS_SQL = f"""
SELECT id, count(*)::BIGINT AS count FROM item_feed WHERE {_VALID} GROUP BY id
"""

ITEM_ID_RUNNING_COUNT_SQL = f"""
SELECT seq, id, count(*) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count
FROM item_feed WHERE {_VALID}
"""

SLIDING_ITEM_COUNT_SQL = f"""
WITH d AS (
    SELECT id, ((epoch_us(emitted_at) // 1000000) - k) * 1000000 AS start_us
    FROM item_feed, range(5) r(k) WHERE {_VALID}
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 5000000) AS window_end,
       id, count(*)::BIGINT AS count
FROM d GROUP BY start_us, id
"""
