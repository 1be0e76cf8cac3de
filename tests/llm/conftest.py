"""Small made-up documents with the odd rows that every text operator must take."""

from __future__ import annotations

import pytest

LONG = "long text " * 3000
ODD_TEXTS = [
    None, "", " ", "\n", "\n\n", "word", "  Two  words ", "tab\tand\r\nreturn\x0b\x0c", "a  b   c   d e\x1cf",
    "Ünïcode Straße, ΣΑΣ. «ñandú»", "same line of text\nother\nSAME line of text ", "same line of text", "don't stop... now!, ok.,", "12 | 34 || $%",
    "emoji 😀 and <|endoftext|> inside.", LONG, LONG,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, long and repeated texts, null sources, and extra columns with names that operators use."""
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", i, "x", None) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[6], rows[10]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, key string, lang string").repartition(3)
