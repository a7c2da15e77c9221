"""Jobs on documents against plain restatements, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import (components, decontaminate, jobs, language, mixing, near_dedup, quality,
                          sharding, tables, token_counts, token_store, toxicity, warc)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, shard int"
BENCHMARK = "the grey heron waits by the lower sluice until dusk. then it eats nine small eels."


def sentence(rng, words=40):
    return " ".join("".join(rng.choice("abcdeklmnorstu") for _ in range(rng.randrange(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, odd characters, nulls, a repeated row and one very long text."""
    rng = random.Random(4)
    texts = [None, "", " \t\n", "!!! 123", "one two", "One TWO", "İx <|endoftext|> é ﬁ 日本語\x85 don't", "a b " * 30]
    base = sentence(rng, 80)
    words = base.split()
    texts += [base, base, base.upper(), " ".join([*words[:-1], "changed"]), " ".join(words[:60])]
    texts += [sentence(rng) + ".\n" + sentence(rng) for _ in range(60)]
    texts += [sentence(rng) + " " + BENCHMARK + " " + sentence(rng), sentence(rng, 20_000)]
    found = [(3 * i, t, "xx" if i % 5 else None, None if i % 7 == 0 else f"s{i % 3 * (i % 2)}", 1, "extra", 9)
             for i, t in enumerate(texts)]
    return [*found, found[20]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return tables.written(spark.createDataFrame(rows, SCHEMA), "test-documents")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_equal_the_library_and_any_one_can_be_read(spark, docs, rows):
    path = tables.new_folder(spark, "test-tokens")
    token_store.write_tokens(docs, path, TOKENIZER)
    library, at, want = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text in sorted(((r[0], r[1] or "") for r in rows)):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_store.read_documents(spark, path).collect())) == want
    counts = token_counts.count_tokens(docs, TOKENIZER).collect()
    assert sorted((r.doc_id, r.n_tokens + 1) for r in counts) == sorted((w[0], w[2]) for w in want)


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 70_000, 2 ** 32 - 1], list(range(0, 300_000, 97))])
def test_segment_round_trip(ids):
    segment = token_store.Segment(token_store.pack(np.array(ids, dtype=np.uint32)))
    assert segment.all().tolist() == ids
    assert [segment[i] for i in range(0, len(ids), 41)] == ids[::41]


def test_near_duplicates_equal_all_pairs(docs, rows):
    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [(r[0], shingles(r[1])) for r in rows]
    group = {doc_id: doc_id for doc_id, _ in sets}
    for _ in range(4):
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_dedup.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((d, len(s), group[d]) for d, s in sets)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100 + i, 100) for i in range(1, 30)] + [(7, 7), (None, 3)]
    found = components.components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_leaks_are_found_whatever_case_and_marks(spark, docs):
    items = spark.createDataFrame([(5, BENCHMARK.upper()), (5, BENCHMARK.replace(" ", ", ")), (6, "too short"), (7, None)],
                                  "item_id long, text string")
    found = decontaminate.find_leaks(docs, items).collect()
    assert len(found) == 2 and {r.item_id for r in found} == {5} and len({r.doc_id for r in found}) == 1
    assert docs.where(F.col("doc_id") == found[0].doc_id).first().text.count("heron") == 1


def test_leaks_do_not_depend_on_how_many_items_are_indexed_at_once(spark, monkeypatch):
    rng = random.Random(8)
    common = sentence(rng, 6)
    texts = [f"{common} {sentence(rng, 8 + i)}. {sentence(rng, 6)}." for i in range(30)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(t.split()[4:])) for i, t in enumerate(texts)], "doc_id long, text string")
    found = []
    for at_once in (1000, 8):
        monkeypatch.setattr(decontaminate, "INDEX_ITEMS", at_once)
        found.append(sorted(map(tuple, decontaminate.find_leaks(docs, items).collect())))
    assert len(found[0]) >= 15 and [r[:2] for r in found[0]] == [r[:2] for r in found[1]]
    assert [r[2] for r in found[0]] == pytest.approx([r[2] for r in found[1]])


def test_short_items_are_found_where_they_occur_whole(spark):
    items = spark.createDataFrame([(1, "Who eats eels? Herons."), (2, "Sluice!"), (3, "..."), (4, BENCHMARK)], "item_id long, text string")
    rng = random.Random(6)
    texts = ["who eats eels herons", "herons: who eats eels", "who eats nine eels herons", "a sluice", BENCHMARK, "",
             sentence(rng, 300) + " WHO eats eels? herons " + sentence(rng, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect())
    assert found == [(0, 1), (3, 2), (4, 2), (4, 4), (6, 1)]


def test_shards_hold_equal_counts_and_the_mixture(spark):
    df = spark.range(4000).select("id", F.when(F.col("id") % 3 > 0, "hot").alias("source"))
    found = sharding.interleave(df, "source", ["id"], 7).toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "min", "max"])
    assert len(found) == 4000 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all() and found.duplicated(["shard", "slot"]).sum() == 0
    hot = found[found.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 3


def test_mix_meets_its_targets(spark):
    df = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"),
                                  F.when(F.col("id") % 4 > 0, F.concat(F.lit("s"), F.col("id") % 4)).alias("source"))
    found = mixing.mix_sources(df).toPandas()
    found["taken"] = found["size"] * found.copies
    by = found.fillna({"source": "~"}).groupby("source").agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    total = by["size"].sum()
    assert by.target.sum() == pytest.approx(1.5 * total) and (by.target <= 2 * by["size"] + 1e-6).all()
    assert found.copies.between(0, 2).all() and (by.taken - by.target).abs().max() <= 8


def test_mixed_documents_are_the_counted_copies(docs):
    copies = Counter()
    for r in mixing.mix_sources(docs).collect():
        copies[r.doc_id, r.source] += r.copies
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter((r.doc_id, r.source) for r in mixed.collect()) == +copies


def test_one_of_repeated_rows_stays(spark, docs, rows):
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert rows[-1][0] in kept and len(kept) == len(set(kept)) < len({r[0] for r in rows})


def test_texts_are_dropped_by_themselves_where_ids_are_null_or_shared(spark, tmp_path):
    rng = random.Random(12)
    good = [sentence(rng, 60) for _ in range(6)]
    leak = f"{sentence(rng, 30)} {BENCHMARK} {sentence(rng, 30)}"
    rows = [(None, good[0]), (None, "too few words"), (None, leak), (5, good[1]), (5, "too few words"), (5, leak),
            (7, good[2]), (7, good[3]), (3, good[2] + " end"), (8, good[4]), (8, good[4]), (None, good[5]), (None, good[5])]
    docs = tables.written(spark.createDataFrame(rows, "doc_id long, text string"), "test-documents")
    spark.createDataFrame([(5, 1), (7, 1), (8, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = lambda stage: Counter(map(tuple, stage(spark, docs, str(tmp_path)).collect()))
    read = left(corpus_pipeline.drop_low_quality)
    assert (5, good[1]) in read and not any(text == "too few words" for _, text in read)
    assert left(corpus_pipeline.drop_benchmark_leaks) == Counter(row for row in rows if row[1] != leak)
    once = left(corpus_pipeline.drop_near_duplicates)
    assert set(once.values()) == {1} and {(3, good[2] + " end"), (7, good[3]), (8, good[4]), (None, good[5])} <= set(once)
    assert (7, good[2]) not in once and Counter(text for _, text in once)[leak] == 1


def test_quality_counts(spark, docs, rows):
    found = {r.doc_id: r for r in quality.score_quality(docs, docs.where("doc_id > 60")).collect()}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        row = found[doc_id]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.sha1(F.col("id").cast("string")).alias("text"))
    assert not quality.log_ratios(docs, docs).any()


def test_language_of_unseen_and_mixed_text():
    rng = random.Random(1)
    tongues = {"aa": "alo alda mar alsa", "bb": "quix quor zeq xaqu"}
    text = lambda k, n: " ".join(rng.choice(tongues[k].split()) + rng.choice(tongues[k].split()) for _ in range(n))
    model = language.train([(text(k, 60), k) for k in tongues for _ in range(20)])
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4, 5], "text": [text("aa", 30), text("bb", 9), text("aa", 20) + " " + text("bb", 8), "12 !", None]})
    out, = language._named(model)(iter([batch]))
    assert out.column("lang_pred").to_pylist() == ["aa", "bb", "aa", "und", "und"]
    assert out.column("n_switches").to_pylist() == [0, 0, 1, 0, 0]


def test_toxic_sentence_is_located():
    """The insult is an invented word."""
    rng = random.Random(2)
    clean = lambda: [(". ".join(sentence(rng, 8) for _ in range(5)), "0") for _ in range(150)]
    bad = [(sentence(rng, 8) + ". " + sentence(rng, 3) + " vlorp " + sentence(rng, 3) + ". " + sentence(rng, 8), "1") for _ in range(60)]
    model = toxicity.train(clean() + bad)
    import pyarrow as pa
    text = "é calm words here. you vlorp of all! more calm words."
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": [text, clean()[0][0], None]})
    out, = toxicity._scored(model)(iter([batch]))
    assert out.column("predicted").to_pylist() == [1, 0, 0]
    span, = out.column("toxic_spans")[0].as_py()
    assert text.encode()[span["start"]:span["end"]] == b"you vlorp of all"


def test_archives_round_trip_with_revisits(spark):
    big = "ü" * 600
    rows = [(1, "http://a.test/ü x", big), (2, None, big), (9, "u", big), (9, "u", big), (4, "v", None), (5, "v", "s"), (6, "v", "s"), (None, "v", big)]
    folder = tables.new_folder(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = warc.read_records(warc.read_index(spark, folder), folder).collect()
    digest = {r[0]: hashlib.sha1((r[2] or "").encode()).hexdigest() for r in rows}
    assert len(got) == len(rows) and all(r.payload_digest == digest[r.page_id] for r in got)
    assert {r.page_id: r.refers_to for r in got if r.record_type == "revisit"} == {1: 9, 2: 9}
    assert sum(r.payload_bytes for r in got) == 5 * 1200 + 2
    one = warc.read_records(warc.read_index(spark, folder).where("page_id = 5"), folder).collect()
    assert [bytes(r.payload) for r in one] == [b"s"]


def test_empty_tables(spark, none):
    items = none.selectExpr("doc_id item_id", "text")
    path, folder = tables.new_folder(spark, "none"), tables.new_folder(spark, "none")
    token_store.write_tokens(none, path, TOKENIZER)
    warc.write_archives(none.selectExpr("doc_id page_id", "text url", "text html"), folder)
    for found in (near_dedup.near_duplicates(none), decontaminate.find_leaks(none, items), mixing.mix_sources(none),
                  sharding.interleave(none, "source", ["doc_id"], 3), quality.score_quality(none, none),
                  token_counts.count_tokens(none, TOKENIZER), token_store.read_documents(spark, path),
                  language.identify_languages(none, language.train_on(none, F.lit(True))),
                  toxicity.score_toxicity(none, toxicity.train([])), warc.read_records(warc.read_index(spark, folder), folder)):
        assert found.count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    leaks = {r.doc_id for r in jobs.benchmark_leaks(spark, root).collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = tables.written(stage(spark, docs, root), "test-stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= (2 if name == "mixing" else 1) * docs.count()
        docs = kept
    assert not leaks & {r.doc_id for r in docs.select("doc_id").collect()}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() == docs.count()
