"""Language of texts, with the spans of mixed-language ones.

Every word gets a score for each language from its letter sequences. The script of
the word, read from code point ranges, first narrows the languages to those
written in it. The Viterbi path through a text then labels each word, at a penalty
for every switch, so that a single odd word does not split a span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import NOT_LETTERS, text_runs, word_spans
from reviewlens.llm.training_sample import id_remainder, labelled_sample
from reviewlens.sources.tables import read_table

MAX_TRAINING_ROWS = 20_000
SLOT_BITS = 16
SWITCH_PENALTY = 8.0
MIN_SCRIPT_SHARE = 0.001
RUN_BYTES = 1 << 22
# First code points of scripts; each range lasts to the next entry.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew",
    0x0600: "Arabic", 0x0900: "Devanagari", 0x0980: "other", 0x0E00: "Thai", 0x0E80: "other",
    0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek",
    0x2000: "other", 0x3040: "Kana", 0x3100: "other", 0x3400: "Han", 0xA000: "other",
    0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "other",
}
_STARTS = np.array(list(SCRIPT_STARTS))
_SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
_SCRIPT_OF_RANGE = np.array([_SCRIPTS.index(name) for name in SCRIPT_STARTS.values()])


@dataclass
class LanguageModel:
    """Learned languages, scores of letter sequences, and languages by script."""

    languages: list[str]
    scores: np.ndarray
    written_in: np.ndarray


def _letter_slots(data: np.ndarray) -> np.ndarray:
    """A hash slot for the four bytes around each letter; separators get the last slot."""
    apart = NOT_LETTERS[data]
    padded = np.zeros(len(data) + 3, np.uint32)
    padded[1:-2] = np.where(apart, 32, data)
    padded[[0, -2, -1]] = 32
    four = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    slots = (four * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
    return np.where(apart, 1 << SLOT_BITS, slots)


def _word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each word's first character, from its UTF-8 bytes."""
    ahead = np.append(data, [0, 0, 0]).astype(np.int64)
    lead, second, third = ahead[starts], ahead[starts + 1] & 63, ahead[starts + 2] & 63
    code = np.select([lead < 0x80, lead < 0xE0, lead < 0xF0],
                     [lead, (lead & 31) << 6 | second, (lead & 15) << 12 | second << 6 | third], 0x2000)
    return _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, code, side="right") - 1]


def train_languages(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn from the text and lang of at most about ``max_rows`` rows with a lang.

    Letter sequences are counted on the executors; the driver receives one bounded
    table for each language.
    """
    width = (1 << SLOT_BITS) + len(_SCRIPTS)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = batch.column("lang").to_pylist(), 0
            for data, offsets in text_runs(batch.column("text")):
                slots = _letter_slots(data)
                starts, _, row = word_spans(data, offsets, NOT_LETTERS)
                scripts = _word_scripts(data, starts)
                for i in range(len(offsets) - 1):
                    found = totals.setdefault(langs[at + i], np.zeros(width, np.int64))
                    own = slots[offsets[i] : offsets[i + 1]]
                    found[: 1 << SLOT_BITS] += np.bincount(own, minlength=(1 << SLOT_BITS) + 1)[:-1]
                    first, last = np.searchsorted(row, [i, i + 1])
                    found[1 << SLOT_BITS :] += np.bincount(scripts[first:last], minlength=len(_SCRIPTS))
                at += len(offsets) - 1
        for lang, found in totals.items():
            slot = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slot)), pa.array(slot), pa.array(found[slot])], ["lang", "slot", "n"])

    known = labelled_sample(docs.filter("lang is not null"), max_rows)
    counts = known.select(F.lower("text").alias("text"), "lang").mapInArrow(
        count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((width, len(languages)))
    table[counts["slot"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    letters, scripts = table[: 1 << SLOT_BITS] + 0.5, table[1 << SLOT_BITS :]
    scores = np.log(letters) - np.log(letters.sum(axis=0))
    middle = scores.sum(axis=1, keepdims=True) / max(len(languages), 1)
    scores = np.vstack([scores - middle, np.zeros(len(languages))])
    written_in = scripts >= MIN_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    written_in[~written_in.any(axis=1)] = True
    return LanguageModel(languages, scores.astype(np.float32), written_in)


def best_paths(scores: np.ndarray, row: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word, where words of one ``row`` form a path.

    All rows advance together, one word at a time; ``scores`` is words x labels.
    """
    words, labels = scores.shape
    rows, first, lengths = np.unique(row, return_index=True, return_counts=True)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    longest = int(lengths[0]) if len(rows) else 0
    alive = np.searchsorted(-lengths, -np.arange(longest), side="left")
    value = np.zeros((len(rows), labels), np.float32)
    previous = np.zeros(words, np.int16)
    stays = np.zeros((words, labels), bool)
    for t in range(longest):
        k = alive[t]
        at, now = first[:k] + t, value[:k]
        best = now.argmax(axis=1)
        jump = now[np.arange(k), best][:, None] - penalty
        stays[at], previous[at] = now >= jump, best
        value[:k] = np.maximum(now, jump) + scores[at]
    path = np.zeros(words, np.int64)
    label = value.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        k = alive[t]
        at, now = first[:k] + t, label[:k]
        path[at] = now
        label[:k] = np.where(stays[at, now], now, previous[at])
    return path


def _label_words(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, penalty: float):
    """Row, bytes and language index of each word of a run."""
    starts, ends, row = word_spans(data, offsets, NOT_LETTERS)
    if not len(starts):
        return row, starts, starts
    scores = np.add.reduceat(model.scores[_letter_slots(data)], starts, axis=0)
    scores[~model.written_in[_word_scripts(data, starts)]] -= 100
    return row, ends - starts, best_paths(scores, row, penalty)


def detect_language(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """A struct of a text's main language, its share of the letters, and all spans.

    lang is the language with most letters, ``und`` for null texts and texts without
    a letter; score is its share, from 0 to 1; spans lists (lang, words) runs in order.
    A model that has learned no language answers ``und`` always.
    """
    count = len(model.languages)
    kind = "struct<lang: string, score: double, spans: array<struct<lang: string, words: int>>>"

    def detect(texts: pa.Array) -> pa.Array:
        found = []
        for data, offsets in text_runs(texts, RUN_BYTES // max(count // 8, 1), 4096):
            rows = len(offsets) - 1
            row, size, path = _label_words(model, data, offsets, penalty)
            letters = np.bincount(row * count + path, size, rows * count).reshape(rows, count)
            main, total = letters.argmax(axis=1), np.maximum(letters.sum(axis=1), 1)
            change = np.flatnonzero(np.diff(row * count + path, prepend=-1))
            lengths = np.diff(np.append(change, len(path)))
            bounds = np.searchsorted(row[change], np.arange(rows + 1))
            for i in range(rows):
                spans = [{"lang": model.languages[path[change[j]]], "words": int(lengths[j])}
                         for j in range(bounds[i], bounds[i + 1])]
                found.append({"lang": model.languages[main[i]], "score": letters[i, main[i]] / total[i],
                              "spans": spans})
        return pa.array(found, pa.struct([
            ("lang", pa.string()), ("score", pa.float64()),
            ("spans", pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())])))]))

    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"),
                    F.array().cast("array<struct<lang: string, words: int>>").alias("spans"))
    if not count:
        return none
    found = F.arrow_udf(detect, kind)(F.lower(text))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(none)


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter of the ids.

    Returns doc_id, held_out, lang_pred, score and spans.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder(4) == 2
    model = train_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
