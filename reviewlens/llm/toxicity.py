"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words are first mapped to roles: insult, threat, target (the person spoken to or
of), negation and reported speech. Small transducers then read the roles of a
sentence and rewrite its insults and threats: one marks those that a negation
reaches, one those after a reporting verb, one those before it ("..., she said"),
and two those with a target before or after them. They are composed into one machine
for each reading direction. Every insult or threat leaves the machines as a pattern,
such as "insult at a target" or "reported threat", and each pattern has a weight. A
text is scored by its patterns, by their number and by how densely they stand in it.

Insults are learned from labelled texts as whole words and word stems, so new
endings and compounds of a known stem count too. A term needs the same evidence
whatever the number of labels, so those of a rare language are learned as well.
Weights are learned too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import NOT_LETTERS, SpanHasher, byte_set, text_runs, word_spans
from reviewlens.llm.training_sample import id_remainder, with_labels
from reviewlens.sources.tables import read_table
from reviewlens.storage import checkpoint_root

MAX_TRAINING_ROWS = 10_000
STEM_BYTES = (4, 5, 6, 7)
MIN_TEXTS = 4
MIN_RATIO = 8.0
# Bound on the chance that a harmless term is found in so many toxic texts.
MAX_CHANCE = 1e-7
COPY_WORDS = 3
# Words that a negation reaches, and words that may follow a reporting verb at the end of a quote.
NEGATION_REACH = 3
REPORT_REACH = 2
SENTENCE_ENDS = byte_set(b".!?;\n")
PAUSES = byte_set(b",:")
# Words of each role in English, German, French and Spanish. A threat also has up to
# ENDING_BYTES more than its stem; the others are whole words.
ROLES = {
    "threat": "kill hurt destroy beat shoot stab töte umbring schlag tuer frapper matar mataré golpe",
    "target": "you your he she they him her them du dich dir ihr euch er sie tu te toi vous il elle "
              "tú ti usted ustedes él ella ellos",
    "negation": "not no never cannot nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says wrote claimed called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
ENDING_BYTES = 3
# What a word can be to the transducers. An insult or threat is HIT plus its pattern.
OTHER, TARGET, NEGATION, REPORT, PAUSE, HIT = 0, 1, 2, 3, 4, 16
THREAT, NEGATED, REPORTED, TARGETED = 1, 2, 4, 8
PATTERNS = 16
FEATURES = 2 * PATTERNS
# A negation, a reporting verb or a missing target leaves at most this part of a pattern's weight.
QUALIFIED = 0.8


@dataclass
class ToxicGrammar:
    """Hashes of learned insults by stem length (0: whole words), and pattern weights."""

    insults: dict[int, np.ndarray]
    bias: float
    weights: np.ndarray


def _words(text: str) -> np.ndarray:
    """Sorted hashes of the words of a list."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), NOT_LETTERS)
    return np.sort(SpanHasher(data).hashes(starts, ends))


def _in(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _terms(hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray, stem: int):
    """Hashes of the stems of ``stem`` bytes, and which words have one; 0 takes whole words."""
    if not stem:
        return hasher.hashes(starts, ends), np.ones(len(starts), bool)
    long = ends - starts > stem
    return hasher.hashes(starts, np.where(long, starts + stem, ends)), long


@dataclass(frozen=True)
class Transducer:
    """A finite-state machine that rewrites symbols: (state, symbol) to (state, symbol)."""

    start: object
    step: Callable[[object, int], tuple[object, int]]

    def then(self, other: Transducer) -> Transducer:
        """The machine that passes what this one writes on to ``other``."""

        def step(state, symbol):
            own, written = self.step(state[0], symbol)
            after, written = other.step(state[1], written)
            return (own, after), written

        return Transducer((self.start, other.start), step)

    def table(self) -> tuple[list[list[int]], list[list[int]]]:
        """Next state and written symbol for each state that can be reached and each symbol."""
        states, following, written = {self.start: 0}, [], []
        for state in (known := [self.start]):
            found = [self.step(state, symbol) for symbol in range(HIT + PATTERNS)]
            for after, _ in found:
                if after not in states:
                    states[after] = len(states)
                    known.append(after)
            following.append([states[after] for after, _ in found])
            written.append([symbol for _, symbol in found])
        return following, written


def _marks(mark: int, start: int, move: Callable[[int, int], int]) -> Transducer:
    """Marks insults and threats while its state is above 0; ``move`` gives the next state."""
    return Transducer(start, lambda state, symbol: (
        move(state, symbol), symbol | mark if symbol >= HIT and state > 0 else symbol))


def _after_negation(left: int, symbol: int) -> int:
    return NEGATION_REACH if symbol == NEGATION else 0 if symbol == PAUSE else max(left - 1, 0)


def _before_report(state: int, symbol: int) -> int:
    """Read backwards: a reporting verb, a word or two, a pause, then the quote (state 1).
    Below 0, the words that may still come before the pause."""
    if state > 0:
        return state
    if symbol == REPORT:
        return -REPORT_REACH - 1
    return int(state < 0) if symbol == PAUSE else min(state + 1, 0)


_TARGETED = _marks(TARGETED, 0, lambda seen, symbol: int(seen or symbol == TARGET))
_REPORTED = _marks(REPORTED, 0, lambda seen, symbol: int(seen or symbol == REPORT))
FORWARD = reduce(Transducer.then, [_marks(NEGATED, 0, _after_negation), _REPORTED, _TARGETED]).table()
BACKWARD = _marks(REPORTED, 0, _before_report).then(_TARGETED).table()


@lru_cache(maxsize=10_000)
def sentence_patterns(symbols: bytes) -> tuple[int, ...]:
    """The patterns of a sentence's insults and threats."""
    for following, written in (FORWARD, BACKWARD):
        state, found = 0, bytearray()
        for symbol in symbols:
            found.append(written[state][symbol])
            state = following[state][symbol]
        symbols = bytes(reversed(found))
    return tuple(symbol - HIT for symbol in symbols if symbol >= HIT)


def _symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, insults: dict[int, np.ndarray]) -> np.ndarray:
    """What each word of a text run is to the transducers."""
    hasher = SpanHasher(data)
    whole = hasher.hashes(starts, ends)
    symbols = np.zeros(len(starts), np.uint8)
    for role, symbol in (("target", TARGET), ("negation", NEGATION), ("report", REPORT)):
        symbols[_in(whole, _ROLE_HASHES[role])] = symbol
    # "n't" ends in a word of its own after a plain apostrophe, but not after a typographic one.
    short = (ends - starts == 1) & (data[starts] == ord("t")) & (starts >= 2)
    symbols[short & (data[starts - 1] == ord("'")) & (data[starts - 2] == ord("n"))] = NEGATION
    long = np.flatnonzero(ends - starts > len(_TYPED_NOT))
    symbols[long[_in(hasher.hashes(ends[long] - len(_TYPED_NOT), ends[long]), _words(_TYPED_NOT.decode()))]] = NEGATION
    for length, stems in _THREATS.items():
        fits = np.flatnonzero((ends - starts >= length) & (ends - starts <= length + ENDING_BYTES))
        symbols[fits[_in(hasher.hashes(starts[fits], starts[fits] + length), stems)]] = HIT + THREAT
    for stem, known in insults.items():
        hashes, has = _terms(hasher, starts, ends, stem)
        symbols[has & _in(hashes, known)] = HIT
    return symbols


def clause_patterns(data: np.ndarray, offsets: np.ndarray, insults: dict[int, np.ndarray]) -> np.ndarray:
    """How often each pattern occurs in each text of a run (texts x patterns).

    A pattern's number adds 1 for a threat (else an insult), 2 if negated, 4 if
    reported, and 8 if its sentence has a target. Only sentences with an insult or a
    threat pass through the transducers.
    """
    counts = np.zeros((len(offsets) - 1, PATTERNS))
    starts, ends, row = word_spans(data, offsets, NOT_LETTERS)
    if not len(starts):
        return counts
    symbols = _symbols(data, starts, ends, insults)
    ended, paused = (np.concatenate([[0], np.cumsum(marks[data])])[starts] for marks in (SENTENCE_ENDS, PAUSES))
    firsts = np.flatnonzero(np.append(True, (np.diff(ended) > 0) | (np.diff(row) > 0)))
    lasts = np.append(firsts[1:], len(starts))
    pause = np.append(False, np.diff(paused) > 0)
    for sentence in np.unique(np.searchsorted(firsts, np.flatnonzero(symbols >= HIT), "right") - 1):
        first, last = firsts[sentence], lasts[sentence]
        read = np.insert(symbols[first:last], np.flatnonzero(pause[first + 1 : last]) + 1, PAUSE)
        for pattern in sentence_patterns(read.tobytes()):
            counts[row[first], pattern] += 1
    return counts


_ROLE_HASHES = {role: _words(words) for role, words in ROLES.items()}
_TYPED_NOT = "n’t".encode()
_THREATS = {
    length: _words(" ".join(stem for stem in ROLES["threat"].split() if len(stem.encode()) == length))
    for length in {len(stem.encode()) for stem in ROLES["threat"].split()}
}


def _features(data: np.ndarray, offsets: np.ndarray, insults: dict[int, np.ndarray]) -> np.ndarray:
    """Pattern counts of each text and for each 1000 bytes of it on a log scale."""
    counts = clause_patterns(data, offsets, insults)
    density = 1000 * counts / np.maximum(np.diff(offsets), 1)[:, None]
    return np.hstack([np.log1p(counts), np.log1p(density)])


def _weight_parts() -> np.ndarray:
    """Matrix that turns any parts of 0 or more into pattern weights in order.

    A part counts for its own pattern and, in full or more, for every pattern of the
    same kind with fewer qualifiers, so a direct insult outweighs a negated or reported one.
    """
    qualifiers = np.arange(PATTERNS) ^ 8  # A missing target qualifies, a target does not.
    own, other = qualifiers[:, None], qualifiers[None, :]
    number = np.array([int(q >> 1).bit_count() for q in qualifiers])[:, None]
    parts = np.where((own % 2 == other % 2) & (own & other == own), QUALIFIED**number, 0)
    return np.kron(np.eye(2), parts)


def _copy_key(texts: pa.Array) -> pa.Array:
    """The smallest hash of a text's runs of three words, which near copies mostly share."""
    keys = [np.zeros(0, np.uint64)]
    for data, offsets in text_runs(texts):
        starts, ends, row = word_spans(data, offsets, NOT_LETTERS)
        last = np.minimum(np.arange(len(row)) + COPY_WORDS, np.searchsorted(row, row, "right")) - 1
        smallest = np.full(len(offsets) - 1, np.iinfo(np.uint64).max)
        np.minimum.at(smallest, row, SpanHasher(data).hashes(starts, ends[last]))
        keys.append(smallest)
    return pa.array(np.concatenate(keys).view(np.int64))


def learn_insults(sample: DataFrame) -> dict[int, np.ndarray]:
    """Words and stems that occur in toxic texts and hardly in others.

    ``sample`` has text (lower case) and label. Near copies count once, so that the
    words of a text that was copied often are not taken for insults.
    """

    def count(batches):
        for batch in batches:
            labels, at = np.asarray(batch.column("label")), 0
            for data, offsets in text_runs(batch.column("text")):
                starts, ends, row = word_spans(data, offsets, NOT_LETTERS)
                hasher = SpanHasher(data)
                for stem in (0, *STEM_BYTES):
                    hashes, has = _terms(hasher, starts, ends, stem)
                    pairs = np.unique(np.stack([hashes[has], row[has].astype(np.uint64)]), axis=1)
                    toxic = labels[at + pairs[1].astype(np.int64)]
                    terms, index = np.unique(pairs[0], return_inverse=True)
                    with_it = np.bincount(index, toxic, len(terms)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(terms), stem, np.int32)), pa.array(terms.view(np.int64)),
                         pa.array(with_it), pa.array(np.bincount(index, minlength=len(terms)) - with_it)],
                        ["stem", "term", "toxic", "clean"])
                at += len(offsets) - 1

    one = F.min(F.struct(F.xxhash64("text"), "text", "label")).alias("one")
    texts = sample.groupBy(F.arrow_udf(_copy_key, "long")("text")).agg(one).select("one.text", "one.label")
    totals = texts.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = totals["toxic"] or 0, totals["n"] - (totals["toxic"] or 0)
    ratio = (F.col("toxic") / max(toxic, 1)) / ((F.col("clean") + 0.1) / max(clean, 1))
    # Chernoff's bound for drawing this many toxic texts or more among those with the term.
    n, share = F.col("toxic") + F.col("clean"), max(toxic, 1) / max(toxic + clean, 1)
    surprise = F.col("toxic") * F.log(F.col("toxic") / n / share) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - share))).otherwise(0)
    found = (
        texts.mapInArrow(count, "stem int, term long, toxic long, clean long")
        .groupBy("stem", "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= MIN_TEXTS) & (ratio >= MIN_RATIO) & (surprise >= -np.log(MAX_CHANCE)))
        .select("stem", "term").toPandas()
    )
    return {int(stem): np.sort(part["term"].to_numpy().view(np.uint64)) for stem, part in found.groupby("stem")}


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicGrammar:
    """Learn the grammar from at most about ``max_rows`` documents labelled toxic 0 or 1."""
    checkpoint_root(docs.sparkSession)
    # Three steps read the sample, so it is stored once.
    sample = with_labels(docs, labels, "toxic", max_rows).select(F.lower("text").alias("text"), "label").checkpoint()
    insults = learn_insults(sample)

    def features(texts: pa.Array) -> pa.Array:
        rows = [row for run in text_runs(texts) for row in _features(*run, insults)]
        return pa.array(rows, pa.list_(pa.float64()))

    found = sample.select(F.arrow_udf(features, "array<double>")("text").alias("features"), "label")
    groups = found.groupBy("features", "label").count().orderBy("features", "label").toPandas()
    x = np.array(groups["features"].tolist()).reshape(-1, FEATURES)
    y, n = groups["label"].to_numpy(float), groups["count"].to_numpy(float)
    to_weights = _weight_parts()
    x, bias, parts = x @ to_weights, 0.0, np.zeros(FEATURES)
    # Gradient steps of a logistic regression in which patterns can only add toxicity.
    step = 4 / (1 + n @ (x * x).sum(axis=1) / max(n.sum(), 1))
    for _ in range(3000 if len(y) else 0):
        error = n * (1 / (1 + np.exp(-(bias + x @ parts))) - y) / n.sum()
        bias -= step * error.sum()
        parts = np.maximum(parts - step * (x.T @ error + 1e-4 * (parts - 1)), 0)
    return ToxicGrammar(insults, bias, to_weights @ parts)


def toxicity_score(text: Column, grammar: ToxicGrammar) -> Column:
    """Probability that a text is toxic, from its whole text; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        parts = [_features(*run, grammar.insults) @ grammar.weights for run in text_runs(texts)]
        return pa.array(1 / (1 + np.exp(-(grammar.bias + np.concatenate([np.zeros(0), *parts])))))

    return F.arrow_udf(score, "double")(F.lower(text))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fifth of the ids.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5 on).
    """
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = id_remainder(5) == 0
    grammar = train_toxicity(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
