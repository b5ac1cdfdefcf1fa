"""Corpus operators against plain Python on small rows made up for the tests: copies, near copies,
shared passages, nulls, empty and very long texts, repeated rows and clashing column names."""

import hashlib
import json
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from neurolap.llm import bpe, language, ngram_join, packing, pitman_yor, quality, repeats, topk, vectors, warc
from neurolap.llm.components import Forest, connected_components
from neurolap.llm.suffixes import InducedSort
from neurolap.llm.words import by_size
from neurolap.llm.workers import Memo, kept, load_tokenizer, tokenizer_spec

RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdefgh", k=RNG.randint(1, 7))) for _ in range(400)]


def _text(n):
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    passage, base = _text(40), _text(200).split(" ")
    near = base.copy()
    near[7] = "changed"
    odd = [None, "", " \n\t", "one", "two words", "Two  WORDS", "é ß x  y ", "<|endoftext|> a", "x" * 9000, "\u095c. \u091c\u095c. \u05d0\ufb2a. \u0130- \u0130stanbul \u00bd x\u0301.", _text(6000)]
    return [*odd, " ".join(base), " ".join(near), " ".join(base), *(f"{_text(30)} {passage} {_text(30)}" for _ in range(5)), "ab " * 300]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "kept", "mine") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")


def _words(text):
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(50, 40), (40, 50), (7, 7), (60, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 31)}, 40: 40, 50: 40}


def test_bpe_decodes_what_the_ids_say():
    spec = json.loads(tokenizer_spec("byte_bpe_50k.json"))
    # Made-up vocabulary of single bytes that knows no "q": its ids decode to texts without that letter.
    spec["model"] |= {"vocab": {t: k for t, k in spec["model"]["vocab"].items() if len(t) == 1 and t != "q"}, "merges": []}
    plain = load_tokenizer(json.dumps(spec))
    ids = plain.encode("a quiet queue, (quite)", add_special_tokens=False).ids
    encoded, decoded = bpe.ChunkEncoder(json.dumps(spec)).encode("a quiet queue, (quite)")
    assert np.frombuffer(encoded, "<i4").tolist() == ids
    assert decoded == plain.decode(ids, skip_special_tokens=False) == "a uiet ueue, (uite)"


def test_bpe_equals_plain_encoding(docs, texts):
    spec = tokenizer_spec("byte_bpe_50k.json")
    plain = load_tokenizer(spec)
    for row in bpe.encode_documents(docs, spec).collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_bpe_encodes_words_of_lines_one_by_one(monkeypatch):
    spec, text = tokenizer_spec("byte_bpe_50k.json"), "Une été, grün.\nNext line\n(and) more\r\n\u00a0x \n y\n\nz"
    plain = load_tokenizer(spec)
    encoder, whole = bpe.ChunkEncoder(spec), []
    encode = encoder.plain
    monkeypatch.setattr(encoder, "plain", lambda part: whole.append(part) or encode(part))
    assert np.frombuffer(encoder.encode(text)[0], "<i4").tolist() == plain.encode(text, add_special_tokens=False).ids
    whole.clear()
    encoder.encode("Une été, grün.\nNext line\n(and) more")
    assert whole == []


def test_words_with_accents_need_no_whole_tokenizer(monkeypatch):
    spec, text = tokenizer_spec("word_bpe_49k.json"), "\u00c9t\u00e9, GR\u00dcN. stra\u00dfe! \u00ff \u00b5 \u00ba"
    encoder = packing.WordEncoder(spec, 1 << 20)
    monkeypatch.setattr(encoder, "plain", None)
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == load_tokenizer(spec).encode(text, add_special_tokens=False).ids


def test_fitting_quality_needs_less_memory_than_its_examples():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(64, 1 << quality.BITS, 5000)).astype(np.int32) for _ in range(1000)]
    tracemalloc.start()
    quality.fit(sets, np.arange(1000) % 2, passes=1)
    assert tracemalloc.get_traced_memory()[1] < sum(s.nbytes for s in sets)
    tracemalloc.stop()


def test_packing_places_every_id_once(docs, texts):
    spec = tokenizer_spec("word_bpe_49k.json")
    plain = load_tokenizer(spec)
    pieces = packing.pack_documents(docs, spec, end_id=2).collect()
    for k, text in enumerate(texts):
        mine = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        total = len(plain.encode(text or "", add_special_tokens=False).ids) + 1
        assert [p.start for p in mine] == [sum(p.length for p in mine[:i]) for i in range(len(mine))]
        assert sum(p.length for p in mine) == total == mine[0].doc_tokens
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in mine)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in sequences.values())


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = _words(text)
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    forest = Forest(len(sets))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                forest.join(a, b)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_documents(docs).collect()}
    assert found == {k: (len(s), forest.root(k)) for k, s in enumerate(sets)}
    assert forest.root(12) == forest.root(13) == 11 and forest.root(5) == 4


def _brute_groups(texts, percent=85):
    """The smallest id reachable by links, by comparing all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = _words(text)
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    forest = Forest(len(sets))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                forest.join(a, b)
    return [forest.root(k) for k in range(len(sets))]


def _edited(text, changes):
    words = text.split(" ")
    for k in range(changes):
        words[RNG.randrange(len(words))] = f"edit{RNG.randrange(10**6)}"
    return " ".join(words)


def test_large_groups_in_blocks_equal_all_pairs(spark):
    """Copies of one text with few to many edits, so that some reach the others over one partner only."""
    base = _text(120)
    texts = [_edited(base, changes % 7) for changes in range(150)] + [_text(120) for _ in range(10)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_documents(rows, block=12).collect()}
    assert [found[k] for k in range(len(texts))] == _brute_groups(texts)


def test_pages_of_one_template_are_not_compared(spark, monkeypatch):
    """Pages that share three quarters of their text meet only where two are near copies."""
    template = _text(90)
    texts = [f"{template} {' '.join(f'own{RNG.randrange(10**9)}' for _ in range(30))}" for _ in range(200)]
    texts.append(texts[17] + " more")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups, sent = ngram_join._candidate_groups, []
    monkeypatch.setattr(ngram_join, "_candidate_groups", lambda *a: sent.append(groups(*a)) or sent[-1])
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_documents(rows).collect()}
    assert found == {k: 17 if k == 200 else k for k in range(201)}
    assert {r.doc_id for r in sent[0].collect()} == {17, 200}


def test_repeats_equal_all_strings(docs, texts):
    seen = set()
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for k, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            gone[at : at + 100] |= raw[at : at + 100] in seen
            seen.add(raw[at : at + 100])
        assert found[k].kept == bytes(b for b, g in zip(raw, gone) if not g)
        assert sum(s & 0xFFFFFFFF for s in found[k].removed) == gone.sum()
    cleaned = repeats.remaining_text(repeats.remove_repeats(docs.drop("kept")))
    assert cleaned.columns == ["doc_id", "text", "lang"] and cleaned.where("text is null").count() == 1


def test_line_shared_by_many_documents_is_spread(spark, scratch):
    letters = lambda n: "".join(RNG.choices("abcdefghij ", k=n))
    line, around = letters(80), [(letters(150), letters(150)) for _ in range(2000)]
    texts = [f"{a}{line}{b}" for a, b in around] + [f"{letters(50)}{around[k][0][-60:]}{line}{letters(90)}" for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.repeated_spans(docs, f"{scratch}/line", most=200, part=4).collect()
    assert {r.doc_id for r in found} == set(range(2000, 2020))
    for k in range(2000, 2020):
        covered = {at for r in found if r.doc_id == k for at in range(r.span >> 32, (r.span >> 32) + (r.span & 0xFFFFFFFF))}
        same = len(os.path.commonprefix([texts[k][190:], around[k - 2000][1]]))
        before = len(os.path.commonprefix([texts[k][:50][::-1], around[k - 2000][0][:-60][::-1]]))
        assert covered == set(range(50 - before, 190 + same))
    sent = spark.read.parquet(f"{scratch}/line").where("shard is not null").groupBy("shard").count()
    assert sent.agg(F.max("count")).first()[0] < 400


@pytest.mark.parametrize("piece", [4, 1 << 20])
def test_suffixes_in_order_with_common_prefixes(piece):
    for trial in range(60):
        text = bytes(RNG.choices(b"ab\xff", k=RNG.randint(1, 60)))
        order, common = (np.concatenate(x) for x in zip(*InducedSort(np.frombuffer(text, np.uint8), 9, piece).run()))
        heads = [text[i : i + 9] for i in order]
        assert heads == sorted(heads) and sorted(order) == list(range(len(text)))
        assert all(len(os.path.commonprefix(pair)) == n for pair, n in zip(zip(heads, heads[1:]), common[1:]))


def test_language_model_counts_and_gain(spark, docs, texts, scratch):
    found = {r.doc_id: r for r in pitman_yor.language_scores(docs, f"{scratch}/lm", F.col("doc_id") != 11).collect()}
    known = {w for k, t in enumerate(texts) if k != 11 for w in _words(t)}
    for k, text in enumerate(texts):
        assert found[k].n_tokens == len(_words(text)) + 1
        assert found[k].n_known == 1 + sum(w in known for w in _words(text))
        assert found[k].score < 0
    assert found[11].score > found[11].base_score


def test_language_model_learns_from_every_preceding_word(spark, scratch):
    pairs = [(f"before{k}", f"behind{k}") for k in range(40)]
    rows = [(k, " ".join(w for pair in RNG.sample(pairs, 20) for w in pair)) for k in range(200)]
    moved = [w for (a, _), (_, b) in zip(pairs[:20], pairs[1:]) for w in (a, b)]
    rows += [(1000, " ".join(w for pair in pairs[:20] for w in pair)), (1001, " ".join(moved))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, split = ({r.doc_id: r for r in pitman_yor.language_scores(docs, f"{scratch}/pairs{n}", F.col("doc_id") < 1000, split_above=n).collect()} for n in (10**6, 50))
    for found in (whole, split):
        assert found[1000].score > found[1001].score + 20  # the same words but one, in other pairs
    assert all(whole[k][:5] == pytest.approx(split[k][:5]) and whole[k].score == pytest.approx(split[k].score, rel=0.1) for k in whole)


def test_unknown_words_are_improbable(spark, scratch):
    rows = [(k, _text(100)) for k in range(100)] + [(1000, _text(100)), (1001, " ".join(f"unseen{k}" for k in range(100)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in pitman_yor.language_scores(docs, f"{scratch}/unseen", F.col("doc_id") < 1000).collect()}
    assert found[1001].n_known == 1 and found[1001].score < found[1000].score - 20


def test_language_model_keeps_events_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    docs = spark.createDataFrame([(k, _text(200)) for k in range(300)], "doc_id long, text string")
    scores = pitman_yor.language_scores(docs.mapInArrow(count, docs.schema), f"{scratch}/once", F.lit(True))
    assert scores.count() == 300
    assert read.value == 3 * 300  # to count them, to find frequent words and to encode them
    stored = sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(f"{scratch}/once") for f in files)
    assert stored < 100_000  # scores only; the events take five times that


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(k, rng.integers(-9, 9, 6).tolist()) for k in range(300)] + [(300, [0] * 6), (301, None), (302, [1, None, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows + rows[:3], "vec_id long, vector array<long>")
    found = topk.top_inner_products(table, table.where("vec_id % 100 = 0"), 5, vector_block=64).collect()
    for own in (0, 100, 200, 300):
        scores = sorted((-int(np.dot(v, rows[own][1])), k) for k, v in rows[:301] if k != own)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == own) == [(i + 1, k, -s) for i, (s, k) in enumerate(scores)]


def test_sorted_lists_equal_all_products():
    rng = np.random.default_rng(3)
    for trial in range(200):
        most = int(rng.choice([2, 9, 300, 1 << 28]))  # the largest products are not exact in floating point
        rows = rng.integers(-most, most, (rng.integers(1, 150), rng.integers(1, 9)))
        ids = rng.permutation(2 * len(rows))[: len(rows)]
        own, query = int(ids[0]), rows[0]
        found = topk.SortedLists(ids, rows).best(query, own, 5)
        wanted = sorted((-int(v @ query), int(k)) for k, v in zip(ids, rows) if k != own)[:5]
        assert [(-int(s), int(k)) for k, s in zip(*found)] == wanted


def test_memo_keeps_what_comes_back():
    asked = []
    memo = Memo(lambda x: asked.append(x) or x.upper(), most_bytes=3060)  # ten entries of one character
    words = [chr(k) for k in range(97, 123)] + [chr(k) for k in range(1072, 1100)]
    for word in words:
        assert memo[word] == word.upper() and memo["a"] == "A" and len(memo) + len(memo.before) <= 20
    assert asked == words


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    rows = [(k, v.tolist(), k % 3) for k, v in enumerate(base)]
    rows += [(100 + k, (base[0] * 3 + rng.normal(size=16) * 0.02).tolist(), 0) for k in range(50)]
    rows += [(200, base[0].tolist(), 1), (201, base[0].tolist(), None), (202, [0.0] * 16, 0), (203, None, 0), (204, [float("nan")] * 16, 0), (None, base[0].tolist(), 0)]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), window=8, block=16).collect()}
    assert len(found) == len(rows)
    assert all(found[k].n_links == 50 and found[k].component_id == 0 for k in [0, *range(100, 150)])
    assert all(found[k].n_links == 0 and found[k].kept for k in [*range(1, 40), 200, 201, 202, 203, 204])


def test_archives_round_trip(spark, scratch):
    page = "<p>é</p>\r\n\r\nWARC/1.1" * 80
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "c", page + "!"), (4, "d", "short"), (5, "e", "short"), (6, "f", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(table), f"{scratch}/archives")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    for k, _, html in rows:
        raw = (html or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert found[k].payload == (None if k == 1 else raw.decode())
    assert (found[1].record_type, found[1].refers_to) == ("revisit", 2)
    assert all(found[k].record_type == "response" for k in range(2, 7))


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    table = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    scored = quality.quality_scores(spark, folder).where("held_out").join(table("labels"), "doc_id")
    assert scored.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    found = language.predicted_languages(spark, folder).where("held_out").join(table("documents"), "doc_id")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_texts_in_languages_not_learned_go(spark, data_dir):
    others = [
        "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
    ]
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text", "lang")
    more = spark.createDataFrame([(10**9 + k, t, None) for k, t in enumerate(others)], docs.schema)
    kept = corpus_pipeline.known_language(spark, docs.unionByName(more), folder)
    assert kept.where(F.col("doc_id") >= 10**9).count() == 0
    assert kept.count() >= 0.995 * docs.where(F.col("text").rlike("[A-Za-z]")).count()


def test_classifiers_on_odd_texts(docs, spark):
    model = language.fit(["der und die", "the of and"] * 20, ["de", "en"] * 20)
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert found[0].lang_pred == found[1].lang_pred == found[2].lang_pred == "und" and found[0].lang == "kept"
    flat = quality.score_quality(docs, quality.fit(quality.feature_sets(["good text", "bad!!"] * 20), np.array([1, 0] * 20)))
    assert flat.where("quality_score between 0 and 1").count() == docs.count()


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert bpe.encode_documents(none, tokenizer_spec("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(none, tokenizer_spec("word_bpe_49k.json"), 2).count() == 0
    assert ngram_join.near_duplicate_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert pitman_yor.language_scores(none, f"{scratch}/none", F.lit(True)).count() == 0
    assert language.identify_language(none, language.train_language(none)).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicate_vectors(empty).count() == 0
    unsearched = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk.top_inner_products(unsearched, unsearched, 5).count() == 0


def test_numbers_are_not_letters():
    model = language.fit(["der und die", "the of and"] * 20, ["de", "en"] * 20)
    assert model.predict(["\u00bd \u00b2 \u2460 \u2163", None, "42 the"])[0] == ["und", "und", "en"]


def test_array_work_drops_caches_of_earlier_jobs():
    cache = kept("cache_of_a_test", dict)
    assert kept("cache_of_a_test", dict) is cache
    list(by_size([], 0))
    assert kept("cache_of_a_test", dict) is not cache
    list(by_size([], 0))


def test_dropped_caches_leave_the_process():
    def held():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    kept("large_cache_of_a_test", lambda: [bytes([k % 251]) * 2000 for k in range(50_000)])
    behind = [bytes([k % 251]) * 2000 for k in range(100)]  # still in use, so the C library cannot shrink its heap by itself
    before = held()
    list(by_size([], 0))
    assert before - held() > 50_000_000 and len(behind) == 100


def test_distinct_events_need_little_memory_besides_the_tokens():
    rng = np.random.default_rng(5)
    line, learned = rng.integers(1, 3000, 1_000_001).astype(np.uint64), rng.random(1_000_000) < 0.8
    tracemalloc.start()
    shard, words, before, counts, event = pitman_yor.distinct_events(line, learned, np.array([7, 9], np.uint64), 40)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (words[event] == line[1:]).all() and (before[event] == line[:-1]).all()
    assert len(np.unique(words * np.uint64(3000) + before)) == len(words) and counts.sum() == learned.sum()
    assert (np.lexsort((before, words, shard)) == np.arange(len(words))).all()
    assert peak < 100 * len(words) + 20 * len(line)
