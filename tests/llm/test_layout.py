"""Sharding, mixing, packing, vectors and chat trees: laws and exact round trips over small made-up rows."""

import os
import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tokenizers

from cellscope.llm import chat_tree, mixing, packing, ring, subspace, tokens

# Made up to hold the chat template's own marks, special tokens and unusual characters.
ODD_TEXTS = [None, "", "ok", "### user:\nhi</turn>\n", r"\### Assistant: </turn> ok", "\\", "a\\\nb:\nc", "<|endoftext|> x",
             "õ 中文 \U0001f600\r\n", "it's  two   spaces "]


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i if i % 3 else None, "x") for i in range(1000)], "doc_id long, extra string")
    placed = ring.assign_shards(rows, "doc_id", shards=7).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(placed) == 1000 and {len(s) for s in slots.values()} == {142, 143}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert ring.assign_shards(rows.limit(0), "doc_id").count() == 0


def test_growing_the_ring_moves_fewer_rows_than_dealing_anew(spark):
    rows = spark.range(20000).withColumnRenamed("id", "doc_id")
    before, after = ({r["doc_id"]: r["shard"] for r in ring.assign_shards(rows, "doc_id", shards=n, nodes=256).collect()}
                     for n in (16, 17))
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)


def test_sainte_lague_quotas_equal_seat_by_seat_award(spark):
    votes = {"a": 5300.0, "b": 2400.0, "c": 2300.0, "d": 40.0, None: 700.0}
    targets = spark.createDataFrame([(s, int(v), v) for s, v in votes.items()], "source string, source_size long, target double")
    got = Counter()
    for r in mixing.shard_quotas(targets, shards=4, block_words=32).collect():
        assert r["quota"] >= 0
        got[r["source"]] += r["quota"]
    held = Counter()
    for _ in range(int(sum(votes.values()) // 32)):
        held[max(votes, key=lambda s: votes[s] / (2 * held[s] + 1))] += 1
    assert got == held


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["hot"] * 6 + ["b", "c", None]), " ".join(["w"] * draw.randint(0, 90))) for i in range(900)]
    rows += [(1000, "tiny", "one two three"), (1001, "none", None), (1002, "b", "w " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sources = dict((r[0], r[1]) for r in rows)
    mixed = mixing.mix_sources(docs).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in mixed:
        source = sources[r["doc_id"]]
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
        size[source] += r["size"]
        target[source] = r["target"]
    assert len(mixed) == len(rows)
    assert all(abs(taken[s] - t) <= 2 * mixing.BLOCK_WORDS and t <= 3 * size[s] + 1e-6 for s, t in target.items())
    assert abs(sum(target.values()) - sum(size.values())) < 1e-3
    assert sorted(mixed) == sorted(mixing.mix_sources(docs.repartition(5)).collect())

    # Every shard holds what its own quotas say, and a document's shards add up to what is taken of it.
    filled = Counter()
    for r in mixed:
        assert sum(part["words"] for part in r["shards"]) == r["taken"]
        filled.update({(sources[r["doc_id"]], part["shard"]): part["words"] for part in r["shards"]})
    targets = mixing.source_targets(docs.select("source", mixing.word_count("text").alias("size")))
    quotas = {(r["source"], r["shard"]): r["quota"] * mixing.BLOCK_WORDS for r in mixing.shard_quotas(targets).collect()}
    tripled = {s for s, t in target.items() if t > 3 * size[s] - mixing.BLOCK_WORDS}
    assert len({shard for _, shard in quotas}) == 16
    assert all(filled[key] == words for key, words in quotas.items() if key[0] not in tripled)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pieces_rebuild_every_document(spark):
    draw = random.Random(2)
    texts = ODD_TEXTS + [" ".join(draw.choices(["one", "two", "drei"], k=draw.randint(1, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    vocabulary = tokens.default_vocabulary()
    plain = tokenizers.Tokenizer.from_file(vocabulary)
    pieces = packing.pack_documents(docs, vocabulary, window=128).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in own)
    sequences = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 128 and sum(sequences.values()) > 0.95 * 128 * len(sequences)
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_plan_uses_every_piece_once():
    draw = np.random.default_rng(3)
    histogram = np.bincount(draw.integers(1, 65, 5000), minlength=65)
    used = Counter()
    for lengths, count in packing.plan_sequences(histogram, 64):
        assert sum(lengths) <= 64 and count > 0
        for n in lengths:
            used[n] += count
    assert used == Counter({n: int(c) for n, c in enumerate(histogram) if c})


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    vectors = [c + draw.normal(size=16) * s for c in centres for s in (0, 0, 0.05, 0.2, 0.3, 0.35)]
    rows = [(3 * i, [float(x) for x in np.float32(v)], "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1001, [0.0] * 16, "x"), (1002, [float("nan")] * 16, "x"), (1003, [None] * 16, "x"), (1004, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    units = np.array([r[1] for r in rows[:len(vectors)]], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.9
    root = np.arange(len(units))
    for _ in range(len(units)):
        root = np.array([root[row].min() for row in near])
    got = {r["vec_id"]: r for r in subspace.similar_vectors(table).collect()}
    assert len(got) == len(rows)
    for i in range(len(units)):
        assert (got[3 * i]["n_links"], got[3 * i]["component_id"]) == (near[i].sum() - 1, 3 * root[i])
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(1000, 1005))


@pytest.fixture()
def turns(spark):
    rows = [(c, t, role, text) for c in range(6) for t, (role, text) in enumerate(
        [("user", "hello"), ("assistant", "hi"), ("user", ODD_TEXTS[c]), ("assistant", ODD_TEXTS[c + 4])][:2 + c % 3])]
    rows += [(7, 0, None, None), (7, 0, None, None), (8, None, "a:\nb", "x"), (9, 0, "assistant", "hello")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_chat_trees_share_turns_and_read_back(spark, turns):
    vocabulary = tokens.default_vocabulary()
    nodes, members = chat_tree.format_conversations(turns, vocabulary)
    by_path = {bytes(r["path"]): r for r in nodes.collect()}
    encoding = tokens.load(vocabulary)
    conversations = {}
    for r in turns.collect():
        conversations.setdefault(r["conv_id"], []).append((r["turn"] or 0, r["role"] or "", r["text"] or ""))
    paths = {}
    for r in members.collect():
        paths.setdefault(r["conv_id"], []).append(bytes(r["path"]))
    assert len(by_path) < sum(map(len, conversations.values()))
    for key, rows in conversations.items():
        chain = [by_path[p] for p in sorted(paths[key], key=len)]
        text = "".join(encoding.decode(np.frombuffer(n["ids"], "<u4").tolist()) for n in chain)
        escape = chat_tree.escape
        assert text == "".join(f"### {escape(role)}:\n{escape(said)}</turn>\n" for _, role, said in sorted(rows))
        lengths = [len(n["ids"]) // 4 for n in chain]
        assert [n["position"] for n in chain] == [sum(lengths[:i]) for i in range(len(chain))]
        assert [tuple(x) for x in chain[-1]["attends"]] == [(n["start"], n["start"] + k) for n, k in zip(chain[:-1], lengths)]
    for tree in {n["tree"] for n in map(lambda r: r, by_path.values()) for n in [{"tree": bytes(n["tree"])}]}:
        at = 0
        for node in sorted((n for n in by_path.values() if bytes(n["tree"]) == tree), key=lambda n: bytes(n["path"])):
            assert node["start"] == at
            at += len(node["ids"]) // 4
    read = {r["conv_id"]: r for r in chat_tree.read_conversations(nodes, members, vocabulary).collect()}
    assert all(read[k]["n_turns"] == len(rows) for k, rows in conversations.items())
    assert read[9]["loss_chars"] == 5 and read[8]["loss_chars"] == 0


def test_no_text_becomes_a_control_token(spark):
    # Made up for the test: a turn that holds the vocabulary's end-of-text string in its role and its text.
    end = "<|endoftext|>"
    rows = spark.createDataFrame([(1, 0, f"user{end}", f"stop {end} here"), (1, 1, "assistant", end)],
                                 "conv_id long, turn long, role string, text string")
    vocabulary = tokens.default_vocabulary()
    nodes, members = chat_tree.format_conversations(rows, vocabulary)
    control = tokens.load(vocabulary).encode(end, allowed_special="all")
    assert len(control) == 1
    assert all(control[0] not in np.frombuffer(r["ids"], "<u4") for r in nodes.collect())
    said = f"user{end}\nstop {end} here\nassistant\n{end}\n"
    read = chat_tree.read_conversations(nodes, members, vocabulary).first()
    assert (read["turns_sha256"], read["loss_sha256"]) == tuple(sha256(t.encode()).hexdigest() for t in (said, end))
    assert (read["n_turns"], read["loss_chars"]) == (2, len(end))


def test_chat_formatting_of_no_turns_is_empty(spark):
    vocabulary = tokens.default_vocabulary()
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, members = chat_tree.format_conversations(none, vocabulary)
    assert nodes.isEmpty() and chat_tree.read_conversations(nodes, members, vocabulary).isEmpty()


def test_token_ids_equal_the_tokenizers_library(data_dir, spark):
    plain = tokenizers.Tokenizer.from_file(tokens.default_vocabulary())
    encoding = tokens.load(tokens.default_vocabulary())
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("text").collect()
    for text in [t or "" for t in ODD_TEXTS] + [r["text"] or "" for r in rows]:
        assert encoding.encode(text, allowed_special="all") == plain.encode(text, add_special_tokens=False).ids
