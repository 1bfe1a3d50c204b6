"""A hidden Markov language model: latent states that follow each other and emit words.

Baum-Welch counts are taken over all learning texts in every round and added up
by Spark. The first rounds tell words apart by spelling classes only, in pieces of
texts, which finds good states fast. The last round takes whole texts and counts for
every word how often each state emits it.

That table of words grows with the corpus and stays distributed: blocks of texts
send their distinct words with both counts to owners of key ranges, and get back
what all learning texts say of these words. Texts are scored by the scaled forward
recursion over their full length.
"""

from __future__ import annotations

from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.storage import stored
from marketlens.llm.tables import summed
from marketlens.llm.words import UNSPACED, mixed, ragged, ranked, slices, sums, words

CLASSES = 1 << 13
#: A block of so many bytes seldom has more than 65,536 distinct words, so their numbers take two bytes.
BLOCK_BYTES = 1 << 20
OWNER_WORDS = 500_000
#: Blocks whose whole texts are learned side by side; long texts then hold up fewer others.
TOGETHER = 6
#: Tokens of its spelling class that a word's own counts are mixed with.
PRIOR = 4
#: The first rounds learn texts in pieces of so many words, all of them.
PIECE = 256
_END = 1
_BLOCK = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "learn": pa.list_(pa.bool_()),
        "lengths": pa.list_(pa.int32()),
        "words": pa.binary(),
        "classes": pa.binary(),
        "tokens": pa.binary(),
    }
)


class MarkovModel(NamedTuple):
    """Chances of the first state, of the next one, and of each class or word (rows) by state."""

    start: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


def _row(schema: pa.Schema, *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)


def _blocks(batches):
    """Texts as numbers of the block's distinct words, each text closed by an end."""
    for batch in batches:
        for part in slices(batch, most=BLOCK_BYTES):
            found = words(part.column("text"), UNSPACED)
            counts = np.diff(found.bounds)
            ends = np.cumsum(counts + 1) - 1
            key = np.full(len(found.key) + len(counts), _END, np.uint64)
            place = ragged(ends - counts, counts)
            key[place] = found.key
            # A word's class comes from its first and last two bytes, in which languages and endings show.
            spelling = np.zeros(len(key), np.uint64)
            last = found.end - 1
            for at in (found.start, np.minimum(found.start + 1, last), np.maximum(last - 1, found.start), last):
                letter = found.data[at].astype(np.uint64)
                letter[(letter >= 0x41) & (letter <= 0x5A)] += np.uint64(0x20)
                spelling[place] = spelling[place] << np.uint64(8) | letter
            distinct, tokens = ranked(key)
            classes = np.zeros(len(distinct), np.uint16)
            classes[tokens] = mixed(spelling) % np.uint64(CLASSES)
            values = (part.column("doc_id").to_pylist(), part.column("learn").to_pylist(), (counts + 1).tolist())
            yield _row(_BLOCK, *values, distinct.tobytes(), classes.tobytes(), tokens.astype(np.uint16 if len(distinct) <= 1 << 16 else np.uint32).tobytes())


def _read(row: dict, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(row[name].as_buffer(), kind)


def _tokens(row: dict) -> np.ndarray:
    return _read(row, "tokens", np.dtype(f"u{len(row['tokens'].as_buffer()) // max(1, int(row['lengths'].sum()))}"))


def _rows(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            row["lengths"] = row["lengths"].values.to_numpy()
            row["learn"] = row["learn"].values.to_numpy(zero_copy_only=False)
            yield row


_COUNTS = pa.schema({"owner": pa.int64(), "block": pa.string()} | dict.fromkeys(("words", "classes", "counts", "shares", "sums"), pa.binary()))


def coded_shares(counts: np.ndarray) -> np.ndarray:
    """Each word's states, as parts of its most frequent one in a byte each; all 0 for words that were never met."""
    most = counts.max(axis=1, keepdims=True)
    return np.rint(255 * counts / np.where(most > 0, most, 1)).astype(np.uint8)


def shares_of(codes: np.ndarray, unmet: np.ndarray) -> np.ndarray:
    """The shares of states that ``coded_shares`` wrote, with ``unmet`` for words that were never met."""
    total = codes.sum(axis=1, keepdims=True, dtype=np.float64)
    return np.where(total > 0, codes / np.where(total > 0, total, 1), unmet)


def _ask(owners: int, model: MarkovModel):
    """Each block's distinct words with their counts and states in its learning texts, cut by owner; one row for several blocks has their starts and transitions."""
    width, states = np.uint64(((1 << 64) - 1) // owners), len(model.start)

    def run(batches):
        for rows in batched(_rows(batches), TOGETHER):
            learned = [_tokens(row)[np.repeat(row["learn"], row["lengths"])] for row in rows]
            classes = [_read(row, "classes", np.uint16) for row in rows]
            length = np.concatenate([row["lengths"][row["learn"]] for row in rows]).astype(np.int64)
            first = np.cumsum(length) - length
            each, moves = _posterior(model, np.concatenate([c[t] for c, t in zip(classes, learned)]), first, length)
            sums_ = np.concatenate([each[first].sum(axis=0), moves.ravel()]).astype(np.float64).tobytes()
            for row, kinds, tokens, chances in zip(rows, classes, learned, np.split(each, np.cumsum([len(t) for t in learned])[:-1])):
                key, block = _read(row, "words", np.uint64), row["block"].as_py()
                counts = np.bincount(tokens, minlength=len(key)).astype(np.int32)
                codes = coded_shares(np.stack([np.bincount(tokens, chances[:, k], len(key)) for k in range(states)], axis=1))
                owner = np.minimum(key // width, np.uint64(owners - 1)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=owners))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    yield _row(_COUNTS, int(owner[a]), block, *(x[a:b].tobytes() for x in (key, kinds, counts, codes)), sums_)
                    sums_ = None

    return run


_TOTALS = pa.schema({"owner": pa.int64(), "block": pa.string(), "totals": pa.binary(), "shares": pa.binary(), "sums": pa.binary()})


def _answer(spelled: np.ndarray):
    """Counts and states of words over all blocks, in each block's order; the first row also has sums over the owner's words.

    To a word's own counts come those of ``PRIOR`` tokens with the usual states
    of its spelling class, as rare words say little about themselves.
    """
    states = spelled.shape[1]

    def run(table: pa.Table) -> pa.Table:
        def read(name: str, kind: type) -> list[np.ndarray]:
            return [np.frombuffer(x.as_buffer(), kind) for x in table.column(name) if x.is_valid]

        key, count = read("words", np.uint64), np.concatenate(read("counts", np.int32)).astype(np.float64)
        distinct, number = ranked(np.concatenate(key))
        total = np.bincount(number, count, len(distinct))
        each = shares_of(np.concatenate(read("shares", np.uint8)).reshape(-1, states), np.zeros(states)) * count[:, None]
        kind = np.zeros(len(distinct), np.int64)
        kind[number] = np.concatenate(read("classes", np.uint16))
        own = np.stack([np.bincount(number, each[:, k], len(distinct)) for k in range(states)], axis=1)
        codes = coded_shares(np.where(total[:, None] > 0, own + PRIOR * spelled[kind], 0))
        met, shares = total > 0, shares_of(codes, np.zeros(states))
        sums_ = np.concatenate([[met.sum()], ((total + 0.1)[:, None] * shares)[met].sum(axis=0), sum(read("sums", np.float64), np.zeros(states + states * states))])
        cuts = np.cumsum([len(k) for k in key])[:-1]
        totals, own = (np.split(x[number], cuts) for x in (total.astype(np.int64), codes))
        columns = [table.column("owner"), table.column("block"), [x.tobytes() for x in totals], [x.tobytes() for x in own], [sums_.tobytes()] + [None] * (len(key) - 1)]
        return pa.table(columns, schema=_TOTALS)

    return run


def _forward(model: MarkovModel, observed: np.ndarray, first: np.ndarray, length: np.ndarray, keep: bool):
    """Log-likelihood of each sequence, and if kept each token's state chances and scale. All sequences go on side by side."""
    order = np.argsort(-length, kind="stable")
    first, ends = first[order], np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    states, scales = (np.empty((len(observed), len(model.start)), np.float32), np.ones(len(observed), np.float32)) if keep else (None, None)
    likely, now = np.zeros(len(first)), np.broadcast_to(model.start, (len(first), len(model.start)))
    for step, live in enumerate(ends.tolist()):
        at = first[:live] + step
        now = (now[:live] @ model.follow if step else now[:live]) * model.emit[observed[at]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        likely[:live] += np.log(scale)
        if keep:
            states[at], scales[at] = now, scale
    out = np.empty(len(first))
    out[order] = likely
    return out, states, scales, (first, ends)


def _posterior(model: MarkovModel, observed: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's state chances given its whole sequence, and the expected number of transitions."""
    _, states, scales, (first, ends) = _forward(model, observed, first, length, True)
    size = len(model.start)
    moves, back = np.zeros((size, size)), np.ones((len(first), size), np.float32)
    for step in reversed(range(len(ends))):
        at = first[: ends[step]] + step
        if step + 1 < len(ends) and (live := ends[step + 1]):
            after = at[:live] + 1
            ahead = model.emit[observed[after]] * back[:live] / scales[after][:, None]
            moves += states[at[:live]].T @ ahead
            back[:live] = ahead @ model.follow.T
        states[at] *= back[: len(at)]
    return states, moves * model.follow


def _expected(model: MarkovModel, observed: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of starts, transitions and emissions, in one array."""
    states, moves = _posterior(model, observed, first, length)
    emitted = np.stack([np.bincount(observed, states[:, k], len(model.emit)) for k in range(len(model.start))], axis=1)
    return np.concatenate([states[first].sum(axis=0), moves.ravel(), emitted.ravel()])


def _train(blocks: DataFrame, states: int, rounds: int) -> tuple[MarkovModel, np.ndarray]:
    """Baum-Welch over the learning texts of all blocks, with spelling classes for words; also each class's shares of states."""
    size = states + states * states + CLASSES * states

    def count(model: MarkovModel):
        def run(batches):
            total = np.zeros(size)
            for row in _rows(batches):
                tokens = _tokens(row)[np.repeat(row["learn"], row["lengths"])]
                length = row["lengths"][row["learn"]].astype(np.int64)
                if len(tokens):
                    pieces = -(-length // PIECE)
                    within = ragged(np.zeros_like(pieces), pieces) * PIECE
                    first = np.repeat(np.cumsum(length) - length, pieces) + within
                    total += _expected(model, _read(row, "classes", np.uint16)[tokens], first, np.minimum(PIECE, np.repeat(length, pieces) - within))
            return total

        return run

    rng = np.random.default_rng(1)
    follow = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    emit = rng.dirichlet(np.full(states, 2.0), CLASSES)
    model = MarkovModel(*(x.astype(np.float32) for x in (np.full(states, 1 / states), follow, emit / emit.sum(axis=0))))
    for _ in range(rounds):
        total = summed(blocks, count(model), size) + 0.01
        start, follow, emit = np.split(total, [states, states + states * states])
        follow, emit = follow.reshape(states, states), emit.reshape(CLASSES, states)
        parts = (start / start.sum(), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
        model = MarkovModel(*(x.astype(np.float32) for x in parts))
    return model, emit / emit.sum(axis=1, keepdims=True)


def score_texts(docs: DataFrame, states: int = 8, rounds: int = 5) -> DataFrame:
    """Learn from the rows of ``doc_id, text, learn`` whose ``learn`` is true, and score all rows.

    Words are runs between ASCII white space, whatever the case of A-Z; each
    text has an end after its last word, which counts as a word. Returns
    ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (words met in learning
    texts), ``train_tokens`` and ``train_words`` (all and distinct words of the
    learning texts), ``score`` (log10 of the text's chance under the model) and
    ``base_score`` (the same if words were drawn one by one, with 0.1 added to
    each count). NULL texts are empty, a NULL ``learn`` is false, repeated rows
    count and are scored each, and other columns are ignored. With no learning
    texts all words are equally unknown. ``rounds`` must be 2 or more. An empty
    table gives an empty one.
    """
    rows = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    schema = "doc_ids array<long>, learn array<boolean>, lengths array<int>, words binary, classes binary, tokens binary"
    blocks = stored(rows.mapInArrow(_blocks, schema).withColumn("block", F.expr("uuid()")), "word-blocks")

    # Tasks get whole rows, so columns that they don't need are left in storage.
    model, spelled = _train(blocks.select("learn", "lengths", "classes", "tokens"), states, rounds - 1)
    held = blocks.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    owners = int(held) // OWNER_WORDS + 1
    asked = blocks.select("block", "learn", "lengths", "words", "classes", "tokens").mapInArrow(_ask(owners, model), from_arrow_schema(_COUNTS))
    answers = stored(asked.groupBy("owner").applyInArrow(_answer(spelled), from_arrow_schema(_TOTALS)), "word-totals")
    sizes = [1, states, states, states * states]
    met, emitted, start, follow = np.split(summed(answers.select("sums").where("sums IS NOT NULL"), _added(sum(sizes)), sum(sizes)), np.cumsum(sizes)[:-1])
    train = blocks.select(F.explode(F.arrays_zip("learn", "lengths")).alias("t")).where("t.learn").agg(F.sum("t.lengths")).first()[0] or 0

    start, follow = start + 0.01, follow.reshape(states, states) + 0.01
    unmet = (emitted + 0.01) / (emitted + 0.01).sum()
    whole = train + 0.1 * (met[0] + 1)
    # How often each state is met, words never seen included, makes its chances of all words add up to 1.
    shared = docs.sparkSession.sparkContext.broadcast((start / start.sum(), follow / follow.sum(axis=1, keepdims=True), unmet, (emitted + 0.1 * unmet) / whole))

    def score(batches):
        start, follow, unmet, share = shared.value
        for row in _rows(batches):
            tokens, bounds = _tokens(row), np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
            count, codes = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in row[name].values]) for name, kind in (("totals", np.int64), ("shares", np.uint8)))
            chance = (count + 0.1) / whole
            emit = shares_of(codes.reshape(-1, states), unmet) * chance[:, None] / share
            likely = _forward(MarkovModel(start, follow, emit), tokens, bounds[:-1], np.diff(bounds), False)[0] / np.log(10)
            fixed = (np.full(len(bounds) - 1, train, np.int64), np.full(len(bounds) - 1, int(met[0]), np.int64))
            columns = [row["doc_ids"].values, row["learn"], np.diff(bounds), sums((count > 0)[tokens], bounds), *fixed, likely, sums(np.log10(chance)[tokens], bounds)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], _SCORED)

    # Owners hold ranges of keys in order, so a block's answers in the order of owners fit its sorted words.
    each = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("owner", "totals", "shares"))).alias("each"))
    each = each.select("block", F.col("each.totals").alias("totals"), F.col("each.shares").alias("shares"))
    schema = "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, train_words long, score double, base_score double"
    return blocks.select("block", "doc_ids", "learn", "lengths", "tokens").join(each, "block").mapInArrow(score, schema)


_SCORED = ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "train_words", "score", "base_score"]


def _added(size: int):
    def run(batches) -> np.ndarray:
        return sum((np.frombuffer(part.as_buffer(), np.float64) for batch in batches for part in batch.column("sums")), np.zeros(size))

    return run
