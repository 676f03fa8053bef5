"""Small synthetic corpora for tests."""

import random
import re
import string

from tillwatch.runtime.frames import create_local_dataframe

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "size",
    "row",
    "rank",
    "count",
    "score",
    "start",
    "key",
    "position",
    "bucket",
    "id",
    "ids",
    "kept",
    "turn",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text[, source]) tuples, adding `CONFLICTING_COLUMNS`."""
    schema = "doc_id long, text string, source string, " + ", ".join(
        f"{name} string" for name in CONFLICTING_COLUMNS
    )
    records = [
        dict(zip(("doc_id", "text", "source"), row))
        | dict.fromkeys(CONFLICTING_COLUMNS, "own")
        for row in rows
    ]
    return create_local_dataframe(spark, records, schema).coalesce(num_partitions)


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def random_text(seed, words, vocab_size=500):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(words))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def edge_case_rows():
    """Return rows with null, blank, non-ASCII and very long texts, and extreme, duplicate and null ids."""
    long_text = random_text("long", 30_000)
    non_ascii_text = "naïve 日本語 🙂 \x00\x85é\xa0" * 30
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "X",
        non_ascii_text,
        "a" * 3000,
        long_text,
        long_text + " end",
    ]
    rows = [(-1 - index, text) for index, text in enumerate(texts)]
    duplicate_id_rows = [(-50, "twice"), (-50, "twice"), (-51, "b"), (-51, "a")]
    return [*rows, (2**63 - 1, "x"), (-(2**63), "x"), *duplicate_id_rows, (None, "x")]


def texts_by_id(rows):
    """Map each non-null id to its lexicographically smallest text, treating null text as empty."""
    texts = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = min(text or "", texts.get(doc_id, text or ""))
    return dict(sorted(texts.items()))
