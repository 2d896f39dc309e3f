"""Synthetic texts and small corpora for tests."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import create_df
from wardstar.llm.corpus import DOCUMENTS

SYLLABLES = "ka ro mi tu le san vo ri en da pol ish ber nu".split()

# Null, empty and whitespace-only texts, non-ASCII characters, a control character and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Straße ÉTÉ 漢字 😀 a\x00b c",
    "word " * 30_000 + "x" * 50_000,
]

# Column names that the operators use internally, for testing name collisions with input columns.
CONFLICTING_COLUMN_NAMES = "score size key cell doc node row locator text_sha256 kept spans metadata rank label weight".split()


def prose(seed, num_words=120, syllables=SYLLABLES):
    """Generate sentences of synthetic words, about a third of which are short and frequent."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.choice((1, 3, 4))))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def replace_random_words(text, num_replacements, seed=0):
    """Return the text with `num_replacements` randomly chosen words replaced by new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"changed{seed}x{position}"
    return " ".join(words)


def words_of(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def document_rows(rows):
    """Build rows for the documents table from (doc_id, text) tuples with an optional language and source."""
    return [(*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows]


def create_documents_df(spark, rows):
    return create_df(spark, DOCUMENTS.schema, document_rows(rows)).coalesce(2)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
