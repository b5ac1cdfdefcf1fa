"""Scoring of texts by a hierarchical Pitman-Yor language model.

Every word is a dish, served in the restaurant of the word before it; what begins a text is served in
the restaurant of the token that ends texts. All restaurants share one parent, where every table of
theirs is a customer. The parent's own tables are drawn from a uniform choice among the known words
and one unknown word, so an unknown word gets the share of a single word. Tables are sampled by Gibbs
sweeps: all customers of a dish leave and are seated anew one after the other, given the tables
elsewhere. The predictive probabilities are averaged over the sweeps.

Each stretch of documents is kept as numbers of its distinct events (word and word before it), and
asks the shards for their counts and probabilities; a shard gets each event once per stretch, however
frequent it is. Shards are dealt by word, and the events of very frequent words over all shards. The
customers and dishes of a restaurant are summed in buckets dealt by restaurant, which tell each shard
those it asks for. One more bucket sums what all shards share.

All of this is one query whose steps read the same shuffle of events and texts, so these are written to
disk once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.llm.keys import gathered, run_starts, to_buckets
from neurolap.llm.training import held_out
from neurolap.llm.words import by_size, mix, word_hashes
from neurolap.session import run_dir
from neurolap.sources.tables import read_table

END = mix(np.array([7], np.uint64))[0]  # the token behind the last word
_ASKS = {"words": "<u8", "contexts": "<u8", "counts": "<u4"}


def events(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of the texts (words, then one end each), the token before each (the end token for
    the first of a text) and the number of tokens of each text."""
    words, at = word_hashes(texts)
    tokens = np.insert(words, at[1:], END)
    return tokens, np.r_[END, tokens[:-1]], np.diff(at) + 1


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables after seating the customers of each dish one after the other.

    ``weight`` is the weight of a new table: strength plus discounts of all tables, times the
    parent's probability of the dish. The first 16 customers are seated singly, later ones in
    groups of a sixteenth of those seated, so a dish costs few steps however many customers it has.
    """
    tables = (customers > 0).astype(np.int64)
    seated, live = tables.copy(), np.flatnonzero(customers > 1)
    while len(live):
        group = np.minimum(np.maximum(seated[live] // 16, 1), customers[live] - seated[live])
        chance = weight[live] / (weight[live] + seated[live] - discount * tables[live])
        tables[live] += rng.binomial(group, np.clip(chance, 0, 1))
        seated[live] += group
        live = live[seated[live] < customers[live]]
    return tables


@dataclass
class Totals:
    """What the shards share: numbers of tokens, distinct words and distinct events learned, discounts,
    and the tokens and distinct events of the words whose events are dealt over all shards."""

    tokens: int = 0
    words: int = 0
    events: int = 0
    discount: float = 0.5
    parent_discount: float = 0.5
    split: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    split_tokens: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    split_events: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def _places(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the ordered ones, and the places of those."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    found = ordered[place] == values
    return found, place[found]


def predict(word: np.ndarray, count: np.ndarray, room: np.ndarray, customers: np.ndarray, dishes: np.ndarray, totals: Totals, strength: float, sweeps: int, burn_in: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For distinct events sorted by word: training count of the word, and log10 probability of the event.

    ``room`` is each event's restaurant, a place in ``customers`` and ``dishes``. Restaurants, and words
    dealt over all shards, are taken to hold as many tables per event elsewhere as they do in this
    shard, whose events are a random share of all.
    """
    rng = np.random.default_rng(seed)
    starts = run_starts(word)
    which = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(word)]))
    known = np.bincount(which, count).astype(np.int64)
    inner = np.flatnonzero(count > 0)
    here = np.bincount(which[inner], minlength=len(known))
    away = np.zeros(len(known), np.int64)
    spread, place = _places(word[starts], totals.split)
    known[spread], away[spread] = totals.split_tokens[place], totals.split_events[place] - here[spread]
    d, d0, mean = totals.discount, totals.parent_discount, np.zeros(len(word))
    tables, ratio, average = np.ones(len(inner), np.int64), np.ones(len(customers)), 1.0
    branches = (known > 0).astype(np.int64)  # the parent's tables
    served = np.bincount(room[inner], minlength=len(ratio)) + 20.0  # with 20 average dishes as a prior
    for sweep in range(burn_in + sweeps):
        held = dishes * ratio
        parent = np.bincount(which[inner], tables, minlength=len(known))
        parent = np.rint(parent + away * (parent + average) / (here + 1)).astype(np.int64)
        fresh = (strength + d0 * totals.words * branches.sum() / max((known > 0).sum(), 1)) / (totals.words + 1)
        base = (np.maximum(parent - d0 * branches, 0) + fresh) / (strength + totals.events * average)
        if sweep >= burn_in:
            own = np.zeros(len(word))
            own[inner] = np.maximum(count[inner] - d * tables, 0)
            mean += (own + (strength + d * held[room]) * base[which]) / (strength + customers[room])
        tables = seat(count[inner], (strength + d * held[room[inner]]) * base[which[inner]], d, rng)
        branches = seat(parent, np.full(len(parent), fresh), d0, rng)
        average = tables.mean() if len(tables) else 1.0
        ratio = (np.bincount(room[inner], tables, minlength=len(ratio)) + 20 * average) / served
    return known[which], np.log10(mean / sweeps)


def distinct_events(line: np.ndarray, learned: np.ndarray, split: np.ndarray, shards: int, parts: int = 16) -> tuple[np.ndarray, ...]:
    """Distinct events of a line of tokens, in order of shard, word and word before it.

    Returns their shards, words, words before and counts where ``learned`` holds, and for every token but
    the first, which only stands before the second, the event it is. The shards are taken in ``parts``,
    so that sorting needs little memory besides the line.
    """
    tokens, contexts, block = line[1:], line[:-1], 1 << 18
    shard = np.empty(len(tokens), np.uint32)
    for a in range(0, len(tokens), block):
        word, before = tokens[a : a + block], contexts[a : a + block]
        shard[a : a + block] = np.where(_places(word, split)[0], mix(word ^ mix(before)), word) % np.uint64(shards)
    event, found, made, step = np.empty(len(tokens), np.uint32), [], 0, -(-shards // parts)
    for low in range(0, shards, step):
        here = np.flatnonzero((shard >= low) & (shard < low + step))
        word, before = tokens[here], contexts[here]
        _, first, which = np.unique(mix(word) ^ before, return_index=True, return_inverse=True)
        order = np.lexsort((before[first], word[first], shard[here[first]]))
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(made, made + len(order))
        event[here] = rank[which]
        made, first = made + len(order), first[order]
        found.append((shard[here[first]].astype(np.int64), word[first], before[first], np.bincount(which, learned[here], len(order))[order]))
    return *(np.concatenate(x) for x in zip(*found)), event


def _smaller(parts) -> list[bytes]:
    """Byte strings compressed, each behind its length."""
    return [len(x).to_bytes(8, "little") + pa.compress(x, "zstd", asbytes=True) for x in parts]


def _whole(rows: pd.DataFrame, *columns: str) -> pd.DataFrame:
    """The rows with what ``_smaller`` made in these columns as it was."""
    return rows.assign(**{c: [pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) for x in rows[c]] for c in columns})


def _discount(once: int, twice: int) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)


def _totals(numbers: np.ndarray, places: np.ndarray, split: np.ndarray) -> Totals:
    """From sums over all shards: of whole words the tokens, the words learned, once and twice; the events
    learned, once and twice; then the tokens and events of each split word."""
    tokens, words, once, twice, distinct, single, double = numbers[:7].tolist()
    spread = numbers[7:]
    return Totals(
        tokens + int(spread.sum()), words + int((spread > 0).sum()), distinct, _discount(single, double),
        _discount(once + int((spread == 1).sum()), twice + int((spread == 2).sum())), split, spread, places[7:],
    )


def _gather(rows: pd.DataFrame, buckets: int):
    """A shard's distinct events, in order of word and restaurant: words, training counts and places of
    their restaurants; for every event asked for, which of them it is; and the restaurants, in order of
    bucket and hash."""
    words, contexts, counts = gathered(rows, **_ASKS)
    order = np.lexsort((contexts, words))
    starts = run_starts(words[order], contexts[order])
    event = np.empty(len(order), np.int64)
    event[order] = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(order)]))
    keys, room = np.unique(contexts[order][starts], return_inverse=True)
    by_bucket = np.argsort(keys % np.uint64(buckets), kind="stable")
    rank = np.empty(len(keys), np.int64)
    rank[by_bucket] = np.arange(len(keys))
    return words[order][starts], np.bincount(event, counts).astype(np.int64), rank[room], event, keys[by_bucket]


def frequent_words(docs: DataFrame, above: int) -> np.ndarray:
    """Hashes, in order, of the words (and the end token) with more than ``above`` tokens in the texts.

    Only counts from batches where a word makes up a thousandth of the tokens are added, so there are
    at most some thousand such words however large the corpus is.
    """

    def count(batches):
        for batch in by_size(batches, 0):
            tokens, number = np.unique(events(batch.column(0).to_pylist())[0], return_counts=True)
            many = number * 1000 >= number.sum()
            yield pa.RecordBatch.from_arrays([pa.array(tokens[many].view(np.int64)), pa.array(number[many])], names=["word", "number"])

    sums = docs.select("text").mapInArrow(count, "word long, number long").groupBy("word").agg(F.sum("number").alias("number"))
    return np.sort(sums.where(F.col("number") > above).toPandas()["word"].to_numpy(np.int64).view(np.uint64))


def language_scores(docs: DataFrame, folder: str, training, strength: float = 1.0, sweeps: int = 4, burn_in: int = 2, stretch_tokens: int = 4_000_000, docs_per_shard: int = 2000, split_above: int = 100_000, seed: int = 1) -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``training`` holds.

    ``docs`` has ``doc_id`` (long) and ``text``, and reads the same when it is read again, as a stored table
    does. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word counts) and ``score``. A null or empty text is one
    end token. Repeated rows and null ids are scored as they come; other columns are left out. ``folder`` is
    a new shared folder for the scores. The events of words with more than ``split_above`` tokens are dealt
    over all shards.
    """
    shards = max(16, docs.count() // docs_per_shard)
    buckets = max(16, shards // 16)
    split = frequent_words(docs, split_above)
    names = ["task", "stretch", "doc_id", "n_tokens", *_ASKS, "codes"]

    def encode(batches):
        made, waiting, held = 0, [], 0

        def flush():
            nonlocal made
            stretch = -1 - (TaskContext.get().partitionId() << 24 | made)  # shards have the numbers from 0
            made += 1
            tokens, numbers, learned, ids = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            # Every text ends with the end token, so the token before is that of the whole stretch.
            shard, words, before, counts, code = distinct_events(np.r_[END, tokens], np.repeat(learned, numbers), split, shards)
            ends = np.cumsum(np.r_[0, numbers])
            steps = _smaller(np.diff(np.sort(code[a:b]), prepend=0).astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:]))
            own, none = pa.array(np.full(len(ids), stretch)), pa.nulls(len(ids), pa.binary())
            yield pa.RecordBatch.from_arrays([own, own, pa.array(ids, from_pandas=True).cast(pa.int64()), pa.array(numbers), none, none, none, pa.array(steps, pa.binary())], names=names)
            number, *parts = to_buckets(shard, *(x.astype(kind) for x, kind in zip((words, before, counts), _ASKS.values())))
            parts, none = [pa.array(_smaller(p.to_pylist()), pa.binary()) for p in parts], pa.nulls(len(number), pa.int64())
            yield pa.RecordBatch.from_arrays([number, pa.array(np.full(len(number), stretch)), none, none, *parts, pa.nulls(len(number), pa.binary())], names=names)

        for batch in by_size(batches, 1):
            tokens, _, numbers = events(batch.column(1).to_pylist())
            ids = np.array(batch.column(0).to_pylist(), dtype=object)
            waiting.append((tokens, numbers, batch.column(2).to_numpy(zero_copy_only=False).astype(bool), ids))
            held += len(tokens)
            if held >= stretch_tokens:
                yield from flush()
                held = 0
        if waiting:
            yield from flush()

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)))
    binary = ", ".join(f"{c} binary" for c in [*_ASKS, "codes"])
    # Every step below takes all rows and columns and leaves out the groups that are not its own: with a filter or
    # a selection of its own, Spark would encode and shuffle the texts for each step anew.
    dealt = rows.mapInArrow(encode, f"task long, stretch long, doc_id long, n_tokens long, {binary}").groupBy("task")

    def summarise(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["task"].iat[0] < 0:
            return pd.DataFrame({"shard": [], "bucket": [], "contexts": [], "customers": [], "dishes": []})
        word, count, room, _, keys = _gather(_whole(rows, *_ASKS), buckets)
        learned = count > 0
        sums = [np.bincount(room, x, minlength=len(keys)).astype("<i8") for x in (count, learned)]
        number, *parts = to_buckets((keys % np.uint64(buckets)).astype(np.int64), keys, *sums)
        starts = run_starts(word)
        tokens, places = np.add.reduceat(count, starts), np.add.reduceat(learned, starts, dtype=np.int64)
        spread, which = _places(word[starts], split)
        whole, shared = tokens[~spread], np.zeros((2, 7 + len(split)), "<i8")
        shared[0, :7] = whole.sum(), (whole > 0).sum(), (whole == 1).sum(), (whole == 2).sum(), learned.sum(), (count == 1).sum(), (count == 2).sum()
        shared[:, 7 + which] = tokens[spread], places[spread]
        parts = [[*p.to_pylist(), x.tobytes()] for p, x in zip(parts, (keys[:1], *shared))]
        return pd.DataFrame({"shard": rows["task"].iat[0], "bucket": [*number.to_pylist(), buckets], **dict(zip(("contexts", "customers", "dishes"), map(_smaller, parts)))})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = _whole(rows, "contexts", "customers", "dishes")
        contexts, customers, dishes = gathered(rows, contexts="<u8", customers="<i8", dishes="<i8")
        if rows["bucket"].iat[0] == buckets:
            sums = [[x.reshape(len(rows), -1).sum(axis=0)] * len(rows) for x in (customers, dishes)]
        else:
            _, place = np.unique(contexts, return_inverse=True)
            cuts = np.cumsum([len(c) // 8 for c in rows["contexts"]])[:-1]
            sums = [np.split(np.bincount(place, x).astype("<i8")[place], cuts) for x in (customers, dishes)]
        return pd.DataFrame({"shard": rows["shard"].to_numpy(), "bucket": rows["bucket"].to_numpy(), **{c: _smaller(x.tobytes() for x in parts) for c, parts in zip(("customers", "dishes"), sums)}})

    restaurants = dealt.applyInPandas(summarise, "shard long, bucket long, contexts binary, customers binary, dishes binary")
    restaurants = restaurants.groupBy("bucket").applyInPandas(add_up, "shard long, bucket long, customers binary, dishes binary")

    def answer(rows: pd.DataFrame, restaurants: pd.DataFrame) -> pd.DataFrame:
        if rows["task"].iat[0] < 0:
            return pd.DataFrame({"stretch": [], "shard": [], "tokens": [], "distinct": [], "known": [], "logs": []})
        rows, restaurants = _whole(rows, *_ASKS), _whole(restaurants.sort_values("bucket"), "customers", "dishes")
        word, count, room, event, _ = _gather(rows, buckets)
        totals = _totals(*gathered(restaurants[-1:], customers="<i8", dishes="<i8"), split)
        customers, dishes = gathered(restaurants[:-1], customers="<i8", dishes="<i8")
        known, logs = predict(word, count, room, customers, dishes, totals, strength, sweeps, burn_in, seed + int(rows["task"].iat[0]))
        cuts = np.cumsum([len(c) // 8 for c in rows["words"]])[:-1]
        return pd.DataFrame({
            "stretch": rows["stretch"].to_numpy(),
            "shard": rows["task"].to_numpy(),
            "tokens": totals.tokens,
            "distinct": totals.words,
            "known": _smaller(x.tobytes() for x in np.split(known[event].astype("<i8"), cuts)),
            "logs": _smaller(x.tobytes() for x in np.split(logs[event].astype("<f4"), cuts)),
        })

    answers = dealt.cogroup(restaurants.groupBy("shard")).applyInPandas(answer, "stretch long, shard long, tokens long, distinct long, known binary, logs binary")

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if texts["task"].iat[0] >= 0:
            return pd.DataFrame({"doc_id": [], "n_tokens": [], "n_known": [], "train_tokens": [], "base_score": [], "score": []})
        known, logs = gathered(_whole(answers.sort_values("shard"), "known", "logs"), known="<i8", logs="<f4")
        tokens, words = (int(answers[c].iat[0]) for c in ("tokens", "distinct"))
        table = np.array([known > 0, np.log10((known + 0.5) / (tokens + 0.5 * (words + 1))), logs])
        sums = np.array([table[:, np.cumsum(np.frombuffer(c, "<u4"), dtype=np.int64)].sum(axis=1) for c in _whole(texts, "codes")["codes"]]).reshape(-1, 3)
        return pd.DataFrame({
            "doc_id": texts["doc_id"].astype("Int64"), "n_tokens": texts["n_tokens"], "n_known": sums[:, 0].astype(np.int64),
            "train_tokens": tokens, "base_score": sums[:, 1], "score": sums[:, 2],
        })

    scores = dealt.cogroup(answers.groupBy("stretch")).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    scores.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of the documents."""
    out = held_out("doc_id", 5, 1)
    scores = language_scores(read_table(spark, folder, "documents"), run_dir(spark, "pitman_yor"), ~out)
    return scores.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
