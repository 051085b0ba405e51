"""Corpus operators against plain Python, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens import session
from ledgerlens.llm import (
    bpe,
    exact_duplicates,
    mixing,
    near_duplicates,
    nearest,
    repeats,
    surrogates,
    toxicity,
    warc,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(rng, text, changes):
    out = text.split(" ")
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"x{rng.randrange(10**6)}"
    return " ".join(out)


def sample_texts():
    """Originals, copies with more and more changes, copies of copies, short, empty and missing texts."""
    rng = random.Random(5)
    texts = []
    for _ in range(6):
        base = " ".join(words(rng, rng.choice([30, 80, 400])))
        texts += [base, base.upper(), edited(rng, base, 1), edited(rng, base, 3), edited(rng, edited(rng, base, 2), 2)]
    passage = " ".join(words(rng, 60))
    texts += [f"{' '.join(words(rng, 50))} {passage} {' '.join(words(rng, 50))}" for _ in range(4)]
    return [*texts, "one two", "One  two", "one two three four five", "", "  \t", None, None, "é" * 60, "é" * 61 + "\x0b1"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", f"s{i % 3}", 0) for i, t in enumerate(sample_texts())]
    rows += [rows[0], rows[7], (None, rows[0][1], None, None, None), (None, "nameless", None, None, None)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def named(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None]


def test_near_duplicates_match_all_pairs(docs):
    rows = sorted(set(named(docs)))
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text.translate(lower))
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    label = {d: d for d, _ in rows}
    for _ in rows:
        for (a, _), x in zip(rows, sets):
            for (b, _), y in zip(rows, sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).where("doc_id IS NOT NULL").collect()}
    assert {d: r.component_id for d, r in got.items()} == label
    assert {d: r.n_shingles for d, r in got.items()} == {d: len(x) for (d, _), x in zip(rows, sets)}
    assert all(r.kept == (d == r.component_id) for d, r in got.items())


def test_exact_duplicates_over_two_deliveries(spark, docs):
    path = session.work_dir(spark, "index")
    index = exact_duplicates.DigestIndex(spark, path, buckets=4)
    rows = exact_duplicates.exact_duplicates(docs, index).collect()
    first = {}
    for d, t in sorted(named(docs)):
        first.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t), d)
    digest = {hashlib.sha256(t.encode()).hexdigest(): d for t, d in first.items()}
    assert len(rows) == docs.count()
    for r in rows:
        assert r.keep_id == digest.get(r.text_sha256) and r.kept == (r.doc_id == r.keep_id)
    later = spark.createDataFrame([(-1, "one two", "", "", 0), (-2, "new", "", "", 0), (-2, "new", "", "", 0)], DOCS)
    reopened = exact_duplicates.DigestIndex(spark, path, buckets=4)
    assert [(r.doc_id, r.text) for r in exact_duplicates.distinct_documents(later, reopened).collect()] == [(-2, "new")]
    assert exact_duplicates.distinct_documents(later, reopened).count() == 0  # the same delivery once more


@pytest.mark.parametrize("common", [repeats.COMMON, 1])
def test_repeats_match_every_window(docs, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    rows = [(d, t.encode()) for d, t in named(docs)]
    first = {}
    for d, t in rows:
        for i in range(len(t) - 49):
            first[t[i : i + 50]] = min(d, first.get(t[i : i + 50], d))
    want = []
    for d, t in rows:
        gone = bytearray(len(t))
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < d:
                gone[i : i + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", bytes(gone)))
        want.append((d, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    got = [(*r[:4], bytes(r.kept)) for r in repeats.without_repeats(docs).where("doc_id IS NOT NULL").collect()]
    assert sorted(got) == sorted(want) and sum(x[2] for x in want) > 1000


def test_windows_of_a_common_anchor_are_spread():
    rng = np.random.default_rng(5)
    texts = rng.integers(97, 123, (400, 160)).astype(np.uint8)
    texts[:, 60:100] = texts[0, 60:100]  # too short to be a repeat
    rows = texts.ravel(), np.arange(401) * 160, np.arange(400)
    keys, counts = np.unique(repeats.stretches(*rows, np.zeros(0, np.uint64)).anchor, return_counts=True)
    assert counts.max() > 300  # in some texts a neighbouring string has a smaller hash
    found = repeats.stretches(*rows, keys[counts >= 100])
    assert np.unique(found.anchor, return_counts=True)[1].max() < 100
    covered = np.zeros(texts.size, int)
    for a, b in zip(found.start, found.end):
        covered[a : b - 49] += 1
    assert (covered.reshape(400, 160)[:, :111] == 1).all() and covered.sum() == 400 * 111


def test_suffix_array_orders_suffixes():
    data = np.frombuffer(b"abracadabra" * 9 + b"banana" * 20, np.uint8)
    order, _ = repeats.suffix_array(data, 50)
    prefixes = [data[i:].tobytes()[:64].ljust(64, b"\0") for i in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)


def test_suffix_array_of_some_suffixes_orders_only_those():
    data = np.frombuffer(b"abracadabra" * 9 + b"banana" * 20, np.uint8)
    starts = np.arange(3, 150, 7)
    order, _ = repeats.suffix_array(data, 50, starts)
    prefixes = [data[i:].tobytes()[:50] for i in order]
    assert sorted(order) == starts.tolist() and prefixes == sorted(prefixes)


def test_encoding_equals_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    source = bpe.tokenizer_source()
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    alphabet = "aaab  \n\t'sltreé漢😀1٣!=-_" + " "
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(3000)] + ["x<|endoftext|> y", "a" * 3000]
    ids = bpe.Tokenizer(source).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    back = bpe.decode(bpe.encode(docs, source), source).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(r.doc_id), r.text or "") for r in docs.collect())


def test_long_texts_are_split_without_a_trace(monkeypatch):
    text = "it's  a   test" * 40 + "=" * 300
    whole = bpe.WORD.findall(text)
    monkeypatch.setattr(bpe, "PIECE", 16)
    assert [w for part in bpe.Tokenizer(bpe.tokenizer_source()).pieces(text) for w in part] == whole


def test_nearest_finds_most_neighbours_and_skips_odd_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 8)).repeat(50, axis=0) + rng.normal(size=(2000, 8)) * 0.4
    points[100:400] = points[100]  # a large group of equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [None] * 8), (5080, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 2000, 20))
    hits = 0
    for q, near in got.items():
        score = points @ points[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(len(score)), -np.round(score, 9)))[:10]
        hits += len({v for v, _ in near.values()} & set(best.tolist()))
        assert all(abs(s - score[v]) < 1e-9 for v, s in near.values())
    assert hits >= 0.9 * 10 * len(got)


def test_nearest_fills_up_from_other_lists(spark):
    rng = np.random.default_rng(4)
    few, many = np.eye(8)[0] * 10 + rng.normal(0, 0.01, (10, 8)), np.eye(8)[1] * 10 + rng.normal(0, 0.5, (90, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate((few, many)))], "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, vectors).groupBy("query_id").count().collect()
    assert len(found) == 100 and {r["count"] for r in found} == {20}


def test_repeated_rows_follow_the_order_of_the_mixture(spark):
    rows = [(i, f"t{i}", "en", "big" if i % 10 else "small", i) for i in range(3000)] + [(None, "n", None, None, 0), (1, "other", "en", "big", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string, source string, block long")
    got = mixing.repeated(docs, repetitions=2.0)
    assert got.columns == docs.columns
    got = [tuple(r) for r in got.collect()]  # in the order of the partitions
    assert set(got) == set(rows)
    small = [i for i, r in enumerate(got) if r[3] == "small"]
    assert len(small) == 600 and len(got) - len(small) == 2702
    blocks = {}
    for r in mixing.mixture(docs.where("doc_id IS NOT NULL"), 2.0).orderBy("block", "place").collect():
        blocks.setdefault((r.doc_id, r["pass"]), len(blocks))
    expected = [i for (i, _), _ in sorted(blocks.items(), key=lambda x: x[1]) if i != 1]
    assert [r[0] for r in got if r[0] not in (None, 1)] == expected


def test_archives_round_trip(spark):
    page, folder = "<p>é</p>" * 20, session.work_dir(spark, "warc")
    rows = [(4, "http://a.example", page), (2, "http://b.example/\r\nx", page), (9, None, page), (3, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", page)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        2: ("response", None), 4: ("revisit", 2), 9: ("revisit", 2), 3: ("response", None), 5: ("response", None), 6: ("response", None), None: ("response", None)
    }
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
    assert got[2].html == page and got[6].html == ""
    assert warc.read_records(index.where("page_id = 5"), folder).first().html == "short"


def test_archive_reads_are_dealt_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 2000)
    folder = session.work_dir(spark, "warc")
    pages = spark.range(200).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 256), 3) AS html")
    index = warc.write_archives(pages, folder)
    read = warc.read_records(index, folder)
    assert read.rdd.getNumPartitions() == -(-index.groupBy().sum("length").first()[0] // 2000)
    assert {r.page_id for r in read.collect()} == set(range(200))
    assert warc.read_records(index.limit(0), folder).count() == 0


def test_mixture_repeats_small_sources(spark):
    rows = [(i, "a b c d", "en", "big" if i % 10 else None, 0) for i in range(2000)]
    mix = mixing.mixture(spark.createDataFrame(rows, DOCS), repetitions=1.5, block_tokens=800).collect()
    big, small = ([r for r in mix if (r.source == "big") is x] for x in (True, False))
    assert len(big) == 1800 and {r.doc_id for r in mix} == set(range(2000))
    assert abs(len(small) - 300) <= 2
    shares = [sum(r.source is None for r in mix if r.block == b) for b in range(5)]
    assert max(shares) - min(shares) <= 4


def test_entropy_target(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    a = mixing.exponent_for_entropy(shares, 1.0)
    p = np.array([0.7, 0.2, 0.1]) ** a
    p /= p.sum()
    assert abs(-(p * np.log(p)).sum() - 1.0) < 1e-4


def labelled(spark, n, seed):
    """Invented documents; toxic ones hold one of four marker words, and junk ones rows of signs."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        toxic, good = rng.random() < 0.2, rng.random() < 0.8
        text = words(rng, 60) + (["###"] * 9 + ["spamword"] if not good else [])
        text += [rng.choice(["badone", "badtwo", "badthree", "badfour"]) + rng.choice(["", ",", "."])] if toxic else []
        rng.shuffle(text)
        docs.append((i, " ".join(text), "en", "s", 0))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_unseen_documents(spark):
    models = toxicity.train(*labelled(spark, 1200, 1))
    docs, labels = labelled(spark, 600, 2)
    rows = toxicity.score(docs, models).join(labels, "doc_id").collect()
    assert sum(r.is_toxic == bool(r.toxic) for r in rows) >= 0.97 * len(rows)
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "", "", 0)], DOCS)
    assert [r.is_toxic for r in toxicity.score(odd, models).collect()] == [False, False]


def test_surrogates_are_consistent_and_distinct(spark):
    # Invented people, addresses and numbers.
    texts = ["Anna Keller, anna@x.org, 10.2.3.4, +1 (310) 555-0101", "anna@x.org and Anna Keller, 4111 1111 1111 1111", "Иван Петров", "plain 12 words", None, ""]
    texts += [f"{i}@y.org" for i in range(50)]
    rows = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], DOCS)
    out = {r.doc_id: r.text for r in surrogates.with_surrogates(rows, "k").collect()}
    assert [out[i] for i in (3, 4, 5)] == texts[3:6]
    name, mail, ip, phone = out[0].split(", ")
    assert out[1].startswith(f"{mail} and {name}, ") and "Anna Keller" not in out[0]
    assert name.split()[0] in surrogates.GIVEN["latin_f"].split() and out[2].split()[0] in surrogates.GIVEN["cyrillic_m"].split()
    assert re.fullmatch(r"(\d{1,3}\.){3}\d{1,3}", ip) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone)
    assert len({out[i] for i in range(6, 56)}) == 50


def test_surrogates_for_every_layout_and_mention(spark):
    # Invented people and addresses; the numbers are test numbers.
    private = ["555-123-4567", "030 1234567", "3782 822463 10005", "378282246310005", "John Smith", "Mary Jones", "Anna McDonald", "Anna O'Brien"]
    texts = [f"see {x} there" for x in private]
    texts += ["Anna Keller came. Later Keller left, and Dr. Keller too.", "Ask Dr. Zorbel now", "A@X.org a@x.org", "(310) 555-0101 or 310-555-0101", "id 123456789012345 stays", "0123 4567 8901 2345 12 apples"]
    rows = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], DOCS)
    out = [r.text for r in surrogates.with_surrogates(rows, "k").orderBy("doc_id").collect()]
    assert [x for x, t in zip(private, out) if x in t or x.split()[-1] in t or not re.fullmatch("see .+ there", t)] == []
    family = re.match(r"\w+ (\w+) came", out[8])[1]
    assert "Keller" not in out[8] and out[8].count(family) == 3 and "Zorbel" not in out[9]
    assert len(set(out[10].split())) == 1 and len({re.sub(r"\D", "", x) for x in out[11].split(" or ")}) == 1
    assert out[12] == texts[12] and re.fullmatch(r"(\d{4} ){4}12 apples", out[13]) and "2345" not in out[13]


def test_surrogates_for_longer_names_and_numbers_with_a_country_code(spark):
    # Invented people and numbers.
    texts = [
        "Mary Jane Watson left; Watson is here", "Иван Петрович Сидоров и Сидоров", "un livre de Anna Keller", "Frau Dr. Zorbel said so", "Дарья Лунина", "Χρήστος Λάμπρου",
        "+1 (310) 555-0101, 310-555-0101, 1-310-555-0101", "+49 30 1234567, +49 (0)30 1234567, 030 1234567", "044 668 18 00", "0000 0000 0000 0000",
    ]
    rows = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], DOCS)
    out = [r.text for r in surrogates.with_surrogates(rows, "k").orderBy("doc_id").collect()]
    private = "Mary Jane Watson Петрович Сидоров Anna Keller Zorbel Дарья Лунина Χρήστος Λάμπρου 5550101 1234567".split()
    assert [x for x in private for t in out if x in t or x in re.sub(r"\D", "", t)] == []
    assert out[3].startswith("Frau Dr. ") and out[8] != texts[8]
    for text, code, length in ((out[6], "+1 ", 10), (out[7], "+49 ", 9)):
        assert text.startswith(code) and len({re.sub(r"\D", "", x)[-length:] for x in text.split(", ")}) == 1


def test_surrogates_in_very_long_runs(spark):
    million = 10**6
    pieces = ["x@y" + ".a" * (million // 2), "Dr. Aa" + "-Aa" * (million // 3), "a." * (million // 2), "Aa-" * (million // 3) + "@", "Anna " * (million // 5), "1" * million]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*pieces, "Call Anna Keller."])], "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.with_surrogates(rows, "k").collect()}
    assert out[0].n_replaced == out[1].n_replaced == out[6].n_replaced == 1
    assert out[4].n_replaced > 0 and all(out[i].text == pieces[i] for i in (2, 3, 5))


def test_surrogates_of_cards_keep_a_valid_check_digit(spark):
    # Made-up numbers with a valid check digit.
    cards = [n for n in (str(4000_0000_0000_0000 + i) for i in range(200)) if sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(n)) % 10 == 0]
    rows = spark.createDataFrame([(i, f"card {n}") for i, n in enumerate(cards)], "doc_id long, text string")
    from pyspark.sql import functions as F

    out = surrogates.with_surrogates(rows, "k").select(F.regexp_extract("text", r"\d+", 0).alias("n"))
    assert out.where(F.expr("luhn_check(n)")).distinct().count() == len(cards) == 20
    assert not {r.n for r in out.collect()} & set(cards)


def test_surrogates_leave_other_columns_alone(spark):
    names = "doc_id long, text string, _row string, _known string, _entities int, _gaps int, entity string, `a.b` int"
    row = spark.createDataFrame([(1, "Ask Anna Keller.", "r", "k", 1, 2, "e", 3)], names)
    out = surrogates.with_surrogates(row, "k").collect()[0]
    assert tuple(out)[2:] == ("r", "k", 1, 2, "e", 3, 1) and "Keller" not in out.text


def test_names_never_run_out(spark):
    from pyspark.sql import functions as F

    tries = spark.range(0, 40).select(surrogates.surrogate("k", F.lit("latin_f"), F.lit("Anna Keller"), F.col("id")).alias("s"), "id")
    found = {r.id: r.s for r in tries.collect()}
    assert len(set(found.values())) == 40 and len(found[39]) > len(found[0]) + 10


def test_clashing_surrogates_are_drawn_again(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(surrogates, "surrogate", lambda key, kind, entity, attempt: F.concat(F.lit("s"), (F.length(entity) + attempt).cast("string")))
    rows = surrogates.surrogates(spark.createDataFrame([("a@b.c",), ("d@e.f",), ("g@h.i",), ("s5",)], "entity string"), "k").collect()
    assert len({r.surrogate for r in rows}) == 4 and not {r.surrogate for r in rows} & {r.entity for r in rows}


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_pipeline_without_labels_of_both_classes(spark, toxic):
    import corpus_pipeline

    rows = [] if toxic is None else [(i, f"some words of text number {i} that nobody else has", "en", "s", 0) for i in range(5)]
    labels = [(r[0], 1, toxic) for r in rows]
    root = session.work_dir(spark, "corpus")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == {r[0] for r in rows}


def test_pipeline_drops_copies_and_toxic_documents(spark):
    import corpus_pipeline

    docs, labels = labelled(spark, 400, 4)
    copies = docs.where("doc_id < 20").selectExpr("doc_id + 1000 AS doc_id", "concat(text, ' ') AS text", "lang", "source", "n_chars")
    root = session.work_dir(spark, "corpus")
    docs.union(copies).write.parquet(f"{root}/documents.parquet")
    labels.write.parquet(f"{root}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, root).collect()}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert len(kept & toxic) <= 3 and len(set(range(400)) - toxic - kept) <= 3 and max(kept) < 1000


def test_bpe_hands_on_a_large_batch_in_parts(monkeypatch):
    monkeypatch.setattr(bpe, "PART_BYTES", 100)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": ["word " * 4, None, "x" * 300, ""] * 10})
    parts = list(bpe.in_parts([batch, batch.slice(0, 0)], "text"))
    assert len(parts) >= 20 and pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
