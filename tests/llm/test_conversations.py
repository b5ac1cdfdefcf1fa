"""Conversation formatting, the prefix trie and resampling against plain Python. All turns are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from neurolap.llm import chat, grams, importance, trie

RNG = random.Random(8)
TURNS = "conv_id long, turn long, role string, text string, part string, node long"
# Texts that look like the template's own markers, made up to test the escapes.
MARKERS = ["", "a", "<|im_end|>", "<|\\im_end|>", "<|im_start|>user\nx<|im_end|>\n", "\\", "<|line_feed|>", "\n", "<|im_end", "<|\\\\line_feed|>", "<"]


@pytest.fixture(scope="module")
def conversations():
    """Turns by conversation: shared beginnings, markers, nulls, repeated turns, a long conversation and a long text."""
    found = {c: [("user", "hello"), ("assistant", RNG.choice("ab"))][: RNG.randint(0, 2)] for c in range(60)}
    for c, turns in found.items():
        turns += [(RNG.choice(["user", "assistant"]), RNG.choice("xyz")) for _ in range(RNG.randint(1, 3))]
    found[70] = [("user", m) for m in MARKERS] + [(m, "t") for m in MARKERS]
    found[71] = [(None, None), ("assistant", None), ("assistant", "said  twice"), ("assistant", "said  twice")]
    found[72] = [("assistant", f"turn {k}") for k in range(400)]
    found[73] = [("assistant", "long " * 300_000), ("user", "é\U0001f600"), ("assistant", "\U0001f600<|im_end|>")]
    return found


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(c, k or None, role, text, "kept", 5) for c, said in conversations.items() for k, (role, text) in enumerate(said)]
    RNG.shuffle(rows)
    return spark.createDataFrame(rows, TURNS).repartition(3)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_turn_comes_back():
    for role in MARKERS:
        for text in MARKERS:
            formatted, start, end = chat.format_turn(role, text)
            assert chat.parse(formatted) == [(role, text, start, end)]
    plain = "a \\ and <|other|> stay as they are"
    assert plain in chat.format_turn("user", plain)[0]


@pytest.mark.parametrize("broken", ["x", "<|im_start|>user", "<|im_start|>user\nx", "<|im_start|>user\nx<|im_end|>", "<|im_start|>user\nx<|im_start|>\n"])
def test_no_other_text_is_parsed(broken):
    assert chat.parse(broken) is None


@pytest.mark.parametrize("most_chars", [1 << 20, 50])
def test_conversations_read_back(turns, conversations, most_chars):
    formatted = chat.format_conversations(turns, most_chars=most_chars)
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert set(found) == set(conversations)
    for c, said in conversations.items():
        said = [(role or "", text or "") for role, text in said]
        learned = "".join(text for role, text in said if role == "assistant")
        assert found[c].turns_sha256 == _sha("".join(f"{role}\n{text}\n" for role, text in said))
        assert (found[c].n_turns, found[c].loss_chars, found[c].loss_sha256) == (len(said), len(learned), _sha(learned))
    parts = formatted.groupBy("conv_id").agg(F.sum(F.length("text")).alias("n")).collect()
    assert {r.conv_id: r.n for r in parts} == {c: r.formatted_chars for c, r in found.items()}


def test_centroid_sums_equal_direct_sums():
    rng = np.random.default_rng(3)
    shapes = [lambda k: k - 1, lambda k: 0, lambda k: rng.integers(-1, k), lambda k: max(k - rng.integers(1, 4), 0)]
    for shape in shapes:
        for n in (1, 2, 3, 50, 300):
            parent = np.array([-1, *(shape(k) for k in range(1, n))])
            values = rng.integers(0, 9, (n, 2))
            direct = values.copy()
            for k in range(n - 1, -1, -1):
                if parent[k] >= 0:
                    direct[parent[k]] += direct[k]
            assert (trie.subtree_totals(parent, values) == direct).all()


def _plain_trie(conversations):
    said = {c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()}
    members = collections.defaultdict(list)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[tuple(said[c][:d])].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * words
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], _sha(",".join(str(c) for c in m if len(said[c]) == len(n))))
        for n, m in members.items()
    }


@pytest.mark.parametrize("most_nodes", [200_000, 60])
def test_trie_equals_plain_one(spark, turns, conversations, most_nodes):
    everyone = {**conversations, 80: [], 3: conversations[3]}
    ids = spark.createDataFrame([(c,) for c in [*everyone, 80, None]], "conv_id long")
    extra = turns.unionByName(spark.createDataFrame([(None, 1, "user", "of no conversation", "", 0)], TURNS))
    found = [tuple(r) for r in trie.prefix_trie(extra, ids, most_nodes=most_nodes).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_trie(everyone)


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert not trie.prefix_trie(none).collect()
    assert not chat.conversation_digests(chat.format_conversations(none)).collect()


def test_hashes_equal_the_libraries():
    records = np.random.default_rng(1).integers(0, 1 << 63, (200, 2)).astype(np.uint64)
    assert grams.xxhash64(records).tolist() == [xxhash.xxh64_intdigest(r.tobytes()) for r in records]
    a, b = [b"", b"x", b"some bytes"], [b" more", b"", b"y" * 5000]
    crcs = (np.array([zlib.crc32(x) for x in part], np.uint32) for part in (a, b))
    joined = grams.joined_crc32(*crcs, np.array([len(x) for x in b]))
    assert joined.tolist() == [zlib.crc32(x + y) for x, y in zip(a, b)]


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_resampling_equals_plain_version(spark):
    words = ["".join(RNG.choices("abcdeé", k=RNG.randint(1, 4))) for _ in range(80)]
    texts = [None, "", "?!", "One", "two, Words", "x" * 9000 + " y", " ".join(RNG.choices(words, k=40_000))]
    texts += [" ".join(RNG.choices(words, k=RNG.randint(5, 60))) for _ in range(150)] + ["same text " * 12] * 9
    target = ["", None, " ".join(words[:30]), "two words"]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, key string, rank int")
    found = {r.doc_id: r for r in importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()}

    buckets = [[zlib.crc32(f.encode()) % 10_000 for f in _features(t)[1]] for t in texts]
    here = collections.Counter(b for doc in buckets for b in doc)
    there = collections.Counter(zlib.crc32(f.encode()) % 10_000 for t in target for f in _features(t)[1])
    s, t = here.total() + 10_000, there.total() + 10_000
    scores = {}
    for k, doc in enumerate(buckets):
        weight = sum(math.floor(1000 * math.log((there[b] + 1) * s / ((here[b] + 1) * t))) for b in doc)
        share = (int(_sha(f"42:{k}")[:8], 16) + 0.5) / 4294967296
        scores[k] = weight + math.floor(-1000 * math.log(-math.log(share)))
        assert (found[k].n_features, found[k].weight, found[k].score) == (len(doc), weight, scores[k])
    enough = sorted((k for k in scores if _features(texts[k])[0] >= 20), key=lambda k: (-scores[k], k))
    drawn = enough[: len(enough) * 20 // 100]
    assert {k: r.rank for k, r in found.items() if r.rank} == {k: n for n, k in enumerate(drawn, 1)}


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert not importance.resample(none, none).collect()
    one = spark.createDataFrame([(None, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_features for r in importance.resample(one, none).collect()) == [0, 6]
