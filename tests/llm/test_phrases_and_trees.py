"""Phrases, conversation trees and sentencepiece ids against plain restatements, on rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm import collocations, pieces, prefix_tree, tables

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_collocations(rows, least, top):
    """Every rule spelt out over all phrases."""
    often, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            often.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {key: a for key, a in often.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and 100 * a >= 80 * found[lang, p[i:j]]}
    ranked = defaultdict(list)
    for (lang, p), a in found.items():
        if (lang, p) not in inside:
            score, k = min((2_000_000 * a // (often[lang, p[:k]] + often[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked[lang].append((-score, -a, " ".join(p).encode(), often[lang, p[:k]], often[lang, p[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                  for lang, all_ in ranked.items() for i, (score, a, p, left, right) in enumerate(sorted(all_)[:top]))


@pytest.mark.parametrize("shard_bytes", [1, 2000, 1 << 23])
def test_collocations_equal_counting_every_phrase(spark, monkeypatch, shard_bytes):
    rng = random.Random(3)
    words = ["the", "The", "of", "grey", "heron", "é", "ﬁn", "x\x85y", "a　b", "eels"]
    rows = [(" ".join(rng.choices(words, [9, 3, 6, 2, 2, 1, 1, 1, 1, 2], k=rng.randrange(60))).replace("of the", "of,the"),
             rng.choice(["en", "de", None])) for _ in range(200)]
    rows += [("grey heron eats eels\tnow", "en")] * 25 + [(None, "en"), ("", None), (" \t. ,", "fr"), ("la la la la la", "it"), *rows[:9]]
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("clash"))
    found = collocations.find_collocations(docs, least=4, top=40)
    assert sorted(tuple(r)[:8] for r in found.collect()) == plain_collocations(rows, 4, 40)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def plain_tree(conversations):
    """Nodes by their full sequences of turns, and totals from the leaves up."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    totals, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len((node[-1][1] if node else "").encode().split())
        totals[node] = sum(leaves for leaves, _ in below) or 1, saved + sum(words for _, words in below)
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below),
                     *totals[node], sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_prefix_tree_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["", "hi", "hi there", "tell me\x85more \n now"]))
    conversations = {c: tuple(turn() for _ in range(rng.randrange(1, 6))) for c in range(80)}
    conversations |= {c: conversations[3] for c in range(80, 140)} | {c: conversations[3] + (turn(),) for c in range(140, 150)}
    conversations |= {500: tuple(turn() for _ in range(700)), 501: (), 502: ()}
    rows = [(c, t or None, role or None, text or None, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "")], "conv_id long, turn long, role string, text string, depth string")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_tree.prefix_tree(df, everyone).collect()), key=str) == plain_tree(conversations)
    assert prefix_tree.prefix_tree(df.limit(0)).count() == 0


def test_repeated_rows_are_turns_of_their_own(spark):
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    found = {(r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in prefix_tree.prefix_tree(df).collect()}
    assert found == {(0, 2, 1, 1), (1, 2, 1, 1), (2, 1, 1, 0)}


def test_message_queue_spills_without_losing_order():
    rng = random.Random(9)
    messages = [(rng.randrange(9), rng.randrange(4), 0, i) for i in range(5000)]
    queue = prefix_tree.MessageQueue(limit=300)
    for message in messages:
        queue.push(message)
    assert len(queue.runs) > 9
    for address in sorted({m[:3] for m in messages}):
        assert sorted(queue.take(address)) == sorted(m for m in messages if m[:3] == address)


def test_rows_of_frequent_keys_are_looked_up(spark):
    rows = tables.written(spark.createDataFrame([(i % 3 if i % 2 else None, i) for i in range(90)], "key int, row int"), "test-rows")
    values = spark.createDataFrame([(0, "a"), (1, "b"), (9, "c")], "key int, value string")
    for often in (5, 10_000):
        found = tables.look_up(rows, values, ["key"], often)
        assert sorted(map(tuple, found.collect())) == sorted((i % 3, i, "ab"[i % 3]) for i in range(90) if i % 2 and i % 3 < 2)


def test_pieces_equal_the_library(spark):
    rng = random.Random(1)
    parts = [" ", "  ", "a", "the", "ing", ".", ",", ")", "\n", "\t", "▁", "é", "é", "ﬁ", "東", "\0", "\x85", "\U0001F9A9", "1", "</s>", "<0x41>", "　"]
    texts = [None, "", " ", *["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)],
             "".join(rng.choices("abcdefgh", k=20_000)), " ".join("".join(rng.choices(parts[2:], k=4)) for _ in range(20_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    library = SentencePieceProcessor(model_file=MODEL)
    want = {i: library.encode(text or "") for i, text in enumerate(texts)}
    encoded = tables.written(pieces.encode_pieces(docs, MODEL), "test-pieces")
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, MODEL).collect()} == {i: library.decode(ids) for i, ids in want.items()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in pieces.piece_digests(docs, MODEL).collect()} == {
        (i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))) for i, ids in want.items()}
    assert pieces.differing_documents(docs, MODEL).count() == pieces.piece_digests(docs.limit(0), MODEL).count() == 0


def test_a_word_met_again_stays_known(monkeypatch):
    model = pieces.PieceEncoder(MODEL)
    model.words.limit = 3
    text = " ".join(["one two three four five", "one"] * 9)
    assert model.encode(text).tolist() == model.library.encode(text)
    assert len(model.words) <= 3 and len(model.words.older) <= 3
