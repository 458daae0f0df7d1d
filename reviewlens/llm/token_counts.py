"""Token counts that follow edits without encoding whole texts again.

A text is cut into pieces at places where the tokenizer's word pattern always cuts,
and a tree holds the token counts of the pieces and their sums. An edit encodes
again only the pieces that it touches, with as much text around it as can change a
cut, and updates the sums above them.

Trees are a column: stored beside their documents, they take later edits without
counting the documents again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import accumulate
from bisect import bisect_right

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.tables import read_table
from reviewlens.storage import job_folder

PIECE_CHARS = 1000
VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two other characters always starts a new word of the pattern.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
IP_ADDRESS = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])")

Edit = tuple[int, int, str]
# A stored tree: the pieces' lengths in characters, and the node sums from the root (at 1) to the pieces.
TREE_TYPE = pa.struct([("lengths", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64()))])
TREE = "struct<lengths: array<int>, sums: array<bigint>>"
EDITS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())]))
EDITS = "array<struct<start: int, end: int, replacement: string>>"


class TokenTree:
    """Token counts of a text's pieces in a binary tree of sums.

    With ``stored``, what ``to_store`` gave for the same text, nothing is counted.
    """

    def __init__(self, text: str, count: Callable[[str], int], piece_chars: int = PIECE_CHARS,
                 stored: dict | None = None):
        cuts = [0]
        if stored:
            cuts = [0, *accumulate(stored["lengths"][:-1])]
        else:
            while cut := SAFE_CUT.search(text, cuts[-1] + piece_chars):
                cuts.append(cut.start())
        self._count = count
        self._pieces = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        self._first = len(self._pieces)
        self.encoded_again = 0
        if stored:
            self._sums = list(stored["sums"])
            return
        self._sums = [0] * self._first + [count(piece) for piece in self._pieces]
        for node in range(self._first - 1, 0, -1):
            self._sums[node] = self._sums[2 * node] + self._sums[2 * node + 1]

    def to_store(self) -> dict:
        return {"lengths": [len(piece) for piece in self._pieces], "sums": self._sums}

    @property
    def text(self) -> str:
        return "".join(self._pieces)

    @property
    def tokens(self) -> int:
        return self._sums[1]

    def edit(self, edits: Iterable[Edit]) -> None:
        """Replace each (start, end, replacement) of the present text.

        Edits must not overlap; those at one place apply in the order given.
        """
        starts = [0, *accumulate(map(len, self._pieces))]
        regions: list[tuple[int, int, list[Edit]]] = []
        for edit in sorted(edits, key=lambda e: e[:2]):
            # A cut depends on the characters on both sides of its space.
            low = bisect_right(starts, max(edit[0] - 2, 0), hi=self._first) - 1
            high = bisect_right(starts, edit[1] + 1, hi=self._first) - 1
            if regions and low <= regions[-1][1]:
                low, last, own = regions.pop()
                regions.append((low, max(high, last), [*own, edit]))
            else:
                regions.append((low, high, [edit]))
        for low, high, own in regions:
            old, at, parts = "".join(self._pieces[low : high + 1]), 0, []
            for start, end, new in own:
                parts += [old[at : start - starts[low]], new]
                at = end - starts[low]
            self._set(low, "".join([*parts, old[at:]]))
            for piece in range(low + 1, high + 1):
                self._set(piece, "")

    def _set(self, piece: int, text: str) -> None:
        tokens = self._count(text) if text else 0
        self.encoded_again += len(text)
        self._pieces[piece] = text
        node, change = self._first + piece, tokens - self._sums[self._first + piece]
        while node:
            self._sums[node] += change
            node //= 2


def personal_data(text: str) -> list[Edit]:
    """Edits that replace e-mail and IPv4 addresses by placeholders."""
    found = [(*m.span(), "[email]") for m in EMAIL.finditer(text)] if "@" in text else []
    taken = [(start, end) for start, end, _ in found]
    for m in IP_ADDRESS.finditer(text):
        if not any(start < m.end() and m.start() < end for start, end in taken):
            found.append((*m.span(), "[ip address]"))
    return found


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("text", pat_str=WORD_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _token_counter(vocabulary: str | None) -> Callable[[], Callable[[str], int]]:
    """What makes a function that counts a text's tokens, to be called inside a task."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()

    def counter() -> Callable[[str], int]:
        encode = _encoding(ranks).encode_ordinary
        return lambda text: len(encode(text))

    return counter


def token_trees(text: Column, vocabulary: str | None = None) -> Column:
    """The token tree of each text, to be stored beside it.

    ``vocabulary`` is the path of a file of byte-pair ranks that the driver can read,
    by default in the folder that TOKENIZER_DIR names. Null counts as empty.
    """
    counter = _token_counter(vocabulary)

    def build(texts: pa.Array) -> pa.Array:
        count = counter()
        return pa.array([TokenTree(value.as_py() or "", count).to_store() for value in texts], TREE_TYPE)

    return F.arrow_udf(build, TREE)(text)


def tree_tokens(tree: Column) -> Column:
    """The number of tokens of a stored tree's text."""
    return tree["sums"][1]


def find_edits(text: Column, find: Callable[[str], list[Edit]] = personal_data) -> Column:
    """The edits that ``find`` lists for each text; none for null."""
    names = ("start", "end", "replacement")

    def search(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, edit)) for edit in find(value.as_py() or "")] for value in texts], EDITS_TYPE)

    return F.arrow_udf(search, EDITS)(text)


def edit_texts(text: Column, tree: Column, edits: Column, vocabulary: str | None = None) -> Column:
    """Apply edits to texts whose trees are known, encoding again only what they touch.

    Returns a struct of the new ``text``, its ``tree``, ready for further edits, and
    ``encoded_again``, the number of characters encoded. Edits are as in
    ``TokenTree.edit``. All fields are null where the text or its edits are null.
    """
    counter = _token_counter(vocabulary)
    fields = [("text", pa.string()), ("tree", TREE_TYPE), ("encoded_again", pa.int64())]

    def apply(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        count, rows = counter(), []
        for value, stored, changes in zip(texts, trees, edits):
            if not (value.is_valid and changes.is_valid):
                rows.append({})
                continue
            tree = TokenTree(value.as_py(), count, stored=stored.as_py())
            tree.edit([(e["start"], e["end"], e["replacement"]) for e in changes.as_py()])
            rows.append({"text": tree.text, "tree": tree.to_store(), "encoded_again": tree.encoded_again})
        return pa.array(rows, pa.struct(fields))

    return F.arrow_udf(apply, f"text string, tree {TREE}, encoded_again long")(text, tree, edits)


def count_with_edits(docs: DataFrame, folder: str, find: Callable[[str], list[Edit]] = personal_data,
                     vocabulary: str | None = None) -> DataFrame:
    """Token counts of documents (doc_id, text) before and after edits.

    The trees of all documents are written to ``folder`` with the edits found, and
    only documents with an edit are opened again. Returns doc_id, tokens_before,
    tokens, edits and encoded_again. Null and empty texts have no token; repeated
    rows and null ids stay rows of their own.
    """
    text = F.col("text")
    found = docs.select("doc_id", "text", token_trees(text, vocabulary).alias("tree"), find_edits(text, find).alias("edits"))
    has_edit = F.size("edits") > 0
    found.withColumn("text", F.when(has_edit, text)).write.parquet(folder)
    kept = docs.sparkSession.read.parquet(folder)
    edited = kept.select("doc_id", "tree", "edits", edit_texts(text, F.col("tree"), F.col("edits"), vocabulary).alias("new"))
    return edited.select(
        "doc_id", tree_tokens(F.col("tree")).alias("tokens_before"),
        F.coalesce(tree_tokens(F.col("new.tree")), tree_tokens(F.col("tree"))).alias("tokens"),
        F.size("edits").cast("long").alias("edits"), F.coalesce("new.encoded_again", F.lit(0)).alias("encoded_again"))


def redacted_token_counts(spark, data_dir: str) -> DataFrame:
    """Token counts of every document before and after its personal data is replaced.

    Returns doc_id, tokens_before, tokens, edits and encoded_again.
    """
    return count_with_edits(read_table(spark, data_dir, "documents"), job_folder(spark, "token_trees"))
