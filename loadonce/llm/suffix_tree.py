"""Log probabilities of texts under a probabilistic suffix tree of words, learned and applied in blocks of documents.

The root predicts a word by its count. A longer context becomes a state of its own only if the words seen after it
diverge enough from what its shorter states predict. Every phrase seen LEAST_COUNT times takes part, so the tree grows
with the corpus. Phrases, states and words are dealt to parts by hash: no task and no driver holds the whole tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadonce.llm.common import passing_tables, ready, small_batches, written
from loadonce.llm.quality import HashTable

BLOCK_BYTES = 4 << 20
CONTEXT_WORDS = 3
#: Times that a phrase must be seen in training to take part in the tree.
LEAST_COUNT = 5
#: Bits of a filter at most. A fuller filter lets more rare phrases through to be counted; it never drops one.
FILTER_BITS = 1 << 31
#: Words that a task counts at once, each once for every block that has it.
PART_WORDS = 1 << 20
#: Nats by which a context must explain the words after it better than its shorter states do, and the same per word.
LEAST_GAIN, LEAST_DIVERGENCE = 10.0, 0.01
#: Weight of the shorter states' prediction in a state's own, in words.
PRIOR = 2.0
END = xxhash.xxh64_intdigest(b"")
#: An odd number that spreads the bits of what it multiplies.
MIX = 0x9E3779B97F4A7C15
#: Tells a context's key in the tree from that of the same words as a phrase.
STATE = np.int64(MIX >> 2)

BLOCKS = "block bigint, ids array<bigint>, train array<boolean>, lengths binary, tokens binary, words binary, kinds bigint"
RESULT = "id bigint, n_tokens bigint, n_known bigint, base double, score double"


def packed(numbers: np.ndarray, kind: type = np.int32) -> bytes:
    """Numbers with their first bytes together, then their second ones and so on, which compresses better."""
    return numbers.astype(kind).view(np.uint8).reshape(len(numbers), -1).T.tobytes() if len(numbers) else b""


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents (id, text, train) as blocks of token numbers, with the hash of each of the block's ``kinds`` of words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "text", BLOCK_BYTES):
            hashes, lengths = [], []
            for text in batch.column("text"):
                words = text.as_py().lower().split()
                hashes += [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), [END]]
                lengths.append(len(words) + 1)
            numbers, words = pd.factorize(np.concatenate(hashes, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.array([batch.column("ids").to_pylist()], pa.list_(pa.int64())),
                pa.array([batch.column("train").to_pylist()], pa.list_(pa.bool_())), pa.array([np.array(lengths, np.int32).tobytes()]),
                pa.array([packed(numbers)]), pa.array([words.tobytes()]), pa.array([len(words)])],
                ["block", "ids", "train", "lengths", "tokens", "words", "kinds"])
            block += 1

    return docs.mapInArrow(encode, BLOCKS)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows with binary values left where they are, read as arrays of 64 or 32 bits; a null is an empty one.

    Packed ones are put together again.
    """
    types = {"words": np.uint64} | dict.fromkeys(("n", "context", "shorter", "keys"), np.int64)
    packed_types = {"tokens": np.int32, "seen": np.int64, "values": np.float32}
    for batch in batches:
        for row in range(batch.num_rows):
            found = {name: np.frombuffer(value.as_buffer() or b"", types.get(name, np.int32)) if pa.types.is_binary(value.type) else value.as_py()
                     for name, value in zip(batch.schema.names, (column[row] for column in batch.columns))}
            for name in found.keys() & packed_types.keys():
                kind = np.dtype(packed_types[name])
                found[name] = np.ascontiguousarray(found[name].view(np.uint8).reshape(kind.itemsize, -1).T).view(kind).reshape(-1)
            yield found


def _owners(row: dict) -> np.ndarray:
    """The document in the block that each token belongs to."""
    return np.repeat(np.arange(len(row["lengths"])), row["lengths"])


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Code of the phrases that are ``context`` without their last word and ``shorter`` without their first."""
    code = (context.view(np.uint64) * np.uint64(MIX)) ^ shorter.view(np.uint64)
    code = (code ^ code >> np.uint64(32)) * np.uint64(MIX)
    return (code ^ code >> np.uint64(29)).view(np.int64) & np.int64(2 ** 62 - 1)


def growing_phrases(words: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of the phrases that end at each place, first those of one word, then of two and so on."""
    code = joined(words, words)
    while True:
        yield code
        code = np.r_[code[:1], joined(code[:-1], code[1:])]


def phrases(words: np.ndarray, length: int) -> np.ndarray:
    """Code of the ``length`` words that end at each place; phrases of different lengths have different codes."""
    return next(islice(growing_phrases(words), length - 1, None))


def _places(owner: np.ndarray) -> np.ndarray:
    """Place of each token in its document."""
    begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    return np.arange(len(owner)) - np.repeat(begins, np.diff(np.r_[begins, len(owner)]))


def _filter(codes: DataFrame) -> Broadcast:
    """A Bloom filter of the ``codes``, each with two bits."""
    bits = min(FILTER_BITS, 1 << max(15, (16 * codes.count()).bit_length()))
    slot = codes.select(F.explode(F.array(*(F.pmod(F.shiftright(codes[0], by), F.lit(bits)) + 1 for by in (0, 30)))).alias("slot"))
    rows = slot.groupBy(F.bitmap_bucket_number("slot").alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    held = np.zeros((bits >> 15, 4096), np.uint8)
    for at, part in zip(*(column.to_pylist() for column in rows.toArrow().columns)):
        held[at - 1] = np.frombuffer(part, np.uint8)
    return codes.sparkSession.sparkContext.broadcast(held.reshape(-1))


def _may_hold(held: np.ndarray, codes: np.ndarray) -> np.ndarray:
    found = np.ones(len(codes), bool)
    for by in (0, 30):
        slot = codes >> by & np.int64(8 * len(held) - 1)
        found &= (held[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
    return found


def _first(number: np.ndarray, kinds: int) -> np.ndarray:
    """A place at which each of the numbers below ``kinds`` stands."""
    first = np.empty(kinds, np.int64)
    first[number] = np.arange(len(number))
    return first


def _count_phrases(blocks: DataFrame, length: int, parts: int, often: Broadcast) -> DataFrame:
    """(gram, context, shorter, n) of the phrases of ``length`` words, two at least, seen LEAST_COUNT times or more in training.

    ``context`` is the phrase without its last word and ``shorter`` without its first. Neither is rarer than the phrase,
    so phrases of which ``often`` lacks one are not counted. A block sends each phrase once.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            owner = _owners(row)
            train = np.array(row["train"], bool)[owner]
            if not train.any():
                continue
            code = phrases(row["words"][row["tokens"][train]], length - 1)
            at = np.flatnonzero(_places(owner[train]) >= length - 1)
            held = _may_hold(often.value, code)
            at = at[held[at] & held[at - 1]]
            context, shorter = code[at - 1], code[at]
            number, gram = pd.factorize(joined(context, shorter))
            first, n = _first(number, len(gram)), np.bincount(number, minlength=len(gram)).astype(np.int64)
            context, shorter, part = context[first], shorter[first], gram % parts
            order = np.argsort((part << 40) + (context >> 22))  # equal contexts side by side take less room
            edge = np.r_[0, np.cumsum(np.bincount(part, minlength=parts))]
            cells = np.flatnonzero(np.diff(edge))
            cut = lambda values: pa.array([values[order[edge[p]:edge[p + 1]]].tobytes() for p in cells], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(cells), cut(context), cut(shorter), cut(n)], ["part", "context", "shorter", "n"])

    def add(group: pa.Table) -> pa.Table:
        context, shorter, n = (np.concatenate(c) for c in zip(*((r["context"], r["shorter"], r["n"]) for r in _rows(group.to_batches()))))
        number, gram = pd.factorize(joined(context, shorter))
        first, total = _first(number, len(gram)), np.zeros(len(gram), np.int64)
        np.add.at(total, number, n)
        kept = total >= LEAST_COUNT
        return pa.table({"gram": gram[kept], "context": context[first[kept]], "shorter": shorter[first[kept]], "n": total[kept]})

    dealt = blocks.select("train", "lengths", "tokens", "words").mapInArrow(deal, "part bigint, context binary, shorter binary, n binary")
    return dealt.groupBy("part").applyInArrow(add, "gram bigint, context bigint, shorter bigint, n bigint")


def _parts(words: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of a block's words in which those of each part lie together, and where each part begins and ends."""
    part = (words % np.uint64(parts)).astype(np.int64)
    return np.argsort(part, kind="stable"), np.r_[0, np.cumsum(np.bincount(part, minlength=parts))]


def _count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """(block, part, seen, tokens, kinds): for each part of a block's words their counts in all training texts.

    Further rows have only (gram, n), the words seen LEAST_COUNT times or more as phrases of one word.
    ``tokens`` and ``kinds``, summed over all rows, are the number of training tokens and of different ones. Words are
    dealt to parts by hash, many to a row. A block has a word once at most, so even the most frequent word brings no
    more than one entry for each block to its part.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = row["words"]
            own = np.bincount(row["tokens"][np.array(row["train"], bool)[_owners(row)]], minlength=len(words))
            order, edge = _parts(words, parts)
            words, own = words[order], own[order].astype(np.int64)
            held = np.flatnonzero(np.diff(edge))
            cut = lambda values: pa.array([values[edge[p]:edge[p + 1]].tobytes() for p in held], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), row["block"])), pa.array(held), cut(words), cut(own)],
                                             ["block", "part", "words", "n"])

    def add(group: pa.Table) -> pa.Table:
        rows = list(_rows(group.to_batches()))
        number, kinds = pd.factorize(np.concatenate([r["words"] for r in rows]))
        total = np.zeros(len(kinds), np.int64)
        np.add.at(total, number, np.concatenate([r["n"] for r in rows]))
        ends = np.cumsum([len(r["words"]) for r in rows])
        first = np.arange(len(rows)) == 0
        seen = pa.table({"block": group.column("block"), "part": group.column("part"),
                         "seen": pa.array([packed(total[part], np.int64) for part in np.split(number, ends[:-1])], pa.binary()),
                         "tokens": first * total.sum(), "kinds": first * np.count_nonzero(total)})
        often = total >= LEAST_COUNT
        return pa.concat_tables([seen, pa.table({"gram": phrases(kinds[often], 1), "n": total[often]})], promote_options="default")

    dealt = blocks.select("block", "train", "lengths", "tokens", "words").mapInArrow(deal, "block bigint, part bigint, words binary, n binary")
    return dealt.groupBy("part").applyInArrow(add, "block bigint, part bigint, seen binary, tokens bigint, kinds bigint, gram bigint, n bigint")


def _diverge(found: DataFrame) -> DataFrame:
    """Contexts with the words after them: which ones predict those better than their shorter states do.

    ``before`` is how often the context was seen and ``p`` the shorter states' prediction. ``p`` becomes the prediction
    with this context, and ``share`` the word's own part in it, 0 where the context is no state. ``rest``, the part left
    to shorter states, stands at one word of each state and is 0 elsewhere.
    """
    words = Window.partitionBy("context")
    found = found.withColumns({"told": F.sum("n").over(words), "chance": F.count("*").over(words), "first": F.min("gram").over(words)})
    found = found.withColumn("total", F.greatest("told", "before"))
    found = found.withColumns({"own": F.col("n") / (F.col("total") + PRIOR), "left": (F.col("total") - F.col("told") + PRIOR) / (F.col("total") + PRIOR)})
    found = found.withColumn("better", F.col("own") + F.col("left") * F.col("p"))
    gain = F.sum(F.col("n") * F.log(F.col("better") / F.col("p"))).over(words) + (F.col("total") - F.col("told")) * F.log("left")
    # ``chance`` is what counts gain by fitting their own noise, at most.
    found = found.withColumn("gain", gain).withColumn(
        "kept", (F.col("gain") >= LEAST_GAIN + F.col("chance")) & (F.col("gain") >= LEAST_DIVERGENCE * F.col("total")))
    return found.select("gram", "context", "n", F.when(F.col("kept"), F.col("better")).otherwise(F.col("p")).alias("p"),
                        F.when(F.col("kept"), F.col("own")).otherwise(0.0).alias("share"),
                        F.when(F.col("kept") & (F.col("gram") == F.col("first")), F.col("left")).otherwise(0.0).alias("rest"))


def grow(blocks: DataFrame, tokens: int, kinds: int, keep: Callable[[DataFrame, str], DataFrame] = written,
         counts: DataFrame | None = None) -> DataFrame:
    """(key, value) of the tree, grown from short contexts to long ones; ``keep`` writes each step's table.

    ``counts`` are those of :func:`_count_words`, where they have been taken already.

    A state's key has the share left to shorter states, and a phrase's key its last word's own share after the others.
    """
    parts, tree = tokens // PART_WORDS + 1, None
    counts = _count_words(blocks, parts) if counts is None else counts
    known = keep(counts.where("gram IS NOT NULL").select("gram", "n"), "phrases").withColumn("p", (F.col("n") + 1) / (tokens + kinds + 1))
    for length in range(2, CONTEXT_WORDS + 2):
        found = _count_phrases(blocks, length, parts, _filter(known.select("gram")))
        found = found.join(known.select(F.col("gram").alias("shorter"), "p"), "shorter").drop("shorter")
        # Joined by context last, the rows already lie as the comparison of contexts needs them.
        found = found.join(known.select(F.col("gram").alias("context"), F.col("n").alias("before")), "context")
        known = keep(_diverge(found), "states")
        level = known.where("share > 0").select(F.col("gram").alias("key"), F.col("share").alias("value")).union(
            known.where("rest > 0").select(F.col("context").bitwiseXOR(F.lit(int(STATE))), "rest"))
        tree = tree.union(level) if tree else level
    return tree.select("key", F.col("value").cast("float"))


def _keys(row: dict, held: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of a block's phrases that the tree may hold, in order of their parts, and where each part begins and ends."""
    words, place, keys = row["words"][row["tokens"]], _places(_owners(row)), []
    for length, code in enumerate(islice(growing_phrases(words), CONTEXT_WORDS + 1), 1):
        code = pd.unique(code[place >= length - 1])  # phrases of other lengths have other codes, so each length can be thinned out alone
        # Single words have no context, and the longest phrases are none.
        asked = [code] * (length > 1) + [code ^ STATE] * (length <= CONTEXT_WORDS)
        keys += [key[_may_hold(held, key)] for key in asked]
    keys = np.concatenate(keys)
    part = keys % parts
    return keys[np.argsort(part, kind="stable")], np.r_[0, np.cumsum(np.bincount(part, minlength=parts))]


def _look_up(blocks: DataFrame, tree: DataFrame, held: Broadcast, parts: int) -> DataFrame:
    """(block, part, values): the tree's values for each part of a block's keys, 0 for those it lacks."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, edge = _keys(row, held.value, parts)
            cells = np.flatnonzero(np.diff(edge))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), row["block"])), pa.array(cells),
                                              pa.array([keys[edge[p]:edge[p + 1]].tobytes() for p in cells], pa.binary())], ["block", "part", "keys"])

    def answer(asked: pa.Table, tree: pa.Table) -> pa.Table:
        table = HashTable(tree.column("key").to_numpy(), tree.column("value").to_numpy())
        values = [packed(table.get(row["keys"])[0], np.float32) for row in _rows(asked.to_batches())]
        return pa.table({"block": asked.column("block"), "part": asked.column("part"), "values": pa.array(values, pa.binary())})

    asked = blocks.select("block", "lengths", "tokens", "words").mapInArrow(ask, "block bigint, part bigint, keys binary")
    tree = tree.withColumn("part", F.pmod("key", F.lit(parts)))
    return asked.groupBy("part").cogroup(tree.groupBy("part")).applyInArrow(answer, "block bigint, part bigint, values binary")


def score(words: np.ndarray, owner: np.ndarray, root: np.ndarray, tree: HashTable) -> np.ndarray:
    """log10 probability of each token: the longest state that is a suffix of the words before it predicts it.

    ``root`` has each token's probability by its count alone. A state's own prediction is smoothed by the next shorter
    state's, so the states are applied from the shortest on.
    """
    p, place = root.copy(), _places(owner) if len(owner) else owner
    for length, (context, phrase) in enumerate(islice(pairwise(growing_phrases(words)), CONTEXT_WORDS), 1):
        at = np.flatnonzero(place >= length)
        rest, found = tree.get(context[at - 1] ^ STATE)
        at, rest = at[found], rest[found]
        own, _ = tree.get(phrase[at])
        p[at] = own + rest * p[at]
    return np.log10(p)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Each step's shuffled data go when its result is written, so that the steps' data do not add up on disk."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def log_probabilities(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base, score) for every row of ``docs``, learning from rows where ``train`` holds.

    Tokens are the words between ASCII white space, A-Z in lower case, and one end. ``base`` is the log10 probability
    by add-one smoothed counts of single tokens, with one more kind of token for all unseen ones; ``score`` is the
    suffix tree's. ``n_known`` counts tokens seen in training and ``train_tokens`` is its size.

    Null texts count as empty and a null ``train`` as false. Repeated rows and null ids are scored like others. Other
    columns are not read. Each block of documents asks for the counts of its own words once, so that common words are
    looked up once a block rather than once a token.
    """
    spark = ready(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("bigint").alias("ids"), F.coalesce(train, F.lit(False)).alias("train"),
                       F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"))
    with _shuffles_removed(spark), passing_tables(spark) as keep:
        blocks = written(_blocks(rows), "token-blocks", group_rows=4)
        parts = (blocks.agg(F.sum("kinds")).first()[0] or 0) // PART_WORDS + 1
        counts = written(_count_words(blocks, parts), "word-counts")
        tokens, kinds = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
        with passing_tables(spark) as keep_step:  # the steps' tables go before the tree is looked up
            tree = keep(grow(blocks, tokens, kinds, keep_step, counts), "tree")
        held_keys, shards = _filter(tree.select("key")), tokens // PART_WORDS + 1
        states = written(_look_up(blocks, tree, held_keys, shards), "block-states")

    def apply(held: pa.Table, known: pa.Table) -> pa.Table:
        row, = _rows(held.to_batches())
        told = sorted(_rows(known.to_batches()), key=lambda part: part["part"])  # each has counts or values
        (keys, _), values = _keys(row, held_keys.value, shards), np.concatenate([part["values"] for part in told])
        tree = HashTable(keys[values > 0], values[values > 0])
        words, owner = row["words"], _owners(row)
        count = np.empty(len(words))
        order, _ = _parts(words, parts)
        count[order] = np.concatenate([part["seen"] for part in told])
        count = count[row["tokens"]]
        root = (count + 1) / (tokens + kinds + 1)
        total = lambda x: np.bincount(owner, weights=x, minlength=len(row["ids"]))
        return pa.table({
            "id": pa.array(row["ids"], pa.int64()), "n_tokens": row["lengths"].astype(np.int64), "n_known": total(count > 0).astype(np.int64),
            "base": total(np.log10(root)), "score": total(score(words[row["tokens"]], owner, root, tree))})

    texts = blocks.select("block", "ids", "lengths", "tokens", "words").groupBy("block")
    known = counts.where("seen IS NOT NULL").select("block", "part", "seen").unionByName(states, allowMissingColumns=True)
    found = texts.cogroup(known.groupBy("block")).applyInArrow(apply, RESULT)
    return found.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base", "score")
