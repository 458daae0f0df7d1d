"""Text expressions against plain-Python versions on generated strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlens.functions import text as tx

ALPHABET = "abcXYZ019_ '.,!?-\t\n\r\x0b\x0céÉàΣσİıß中​ "
SHORT = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{1,2}(?![A-Za-z0-9_])")
WS = re.compile(r"[ \t\n\x0b\x0c\r]")


def strip_py(s: str) -> str:
    return SHORT.sub("", s)


def tokens_py(s: str) -> list[str]:
    return [t for t in WS.split(s.lower()) if t != ""]


def sentences_py(s: str) -> list[str]:
    parts = re.split(r"(?<=[.!?])(?=[ \t\n\x0b\x0c\r])", s)
    trimmed = [re.sub(r"^[ \t\n\x0b\x0c\r]+|[ \t\n\x0b\x0c\r]+\Z", "", p) for p in parts]
    return [p for p in trimmed if p != ""]


texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=20, max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_text_expressions_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select(
        "i",
        tx.strip_short_words("t").alias("stripped"),
        tx.tokenize("t").alias("tokens"),
        tx.split_sentences("t").alias("sentences"),
    ).orderBy("i").collect()
    for v, r in zip(values, rows):
        assert r.stripped == strip_py(v)
        assert strip_py(r.stripped) == r.stripped
        assert r.tokens == tokens_py(v)
        assert r.sentences == sentences_py(v)
