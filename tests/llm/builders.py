"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql.functions import lit

from skyripple.llm.tables import SCHEMAS
from tests.builders import make_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that operators use internally or add to their output.
CONFLICTING_COLUMNS = """row_key _key _found _fields _number rest count key size label labels left right kept
    items passages toxicity copies n_lines removed_lines lang_pred n_words score""".split()


def random_text(seed, n_words, consonants="bdfgklmnprst", vowels="aeiou"):
    """Generate words of two or three random syllables, so that different seeds rarely overlap."""
    rng = random.Random(seed)

    def random_word():
        syllables = range(rng.randint(2, 3))
        return "".join(rng.choice(consonants) + rng.choice(vowels) for _ in syllables)

    return " ".join(random_word() for _ in range(n_words))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def make_document_rows(texts, start_id=0, **fields):
    """Build one document row per text. Each field is a constant or a function of the document id."""
    fields = {"lang": "en", "source": "a"} | fields
    return [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        | {
            name: value(doc_id) if callable(value) else value
            for name, value in fields.items()
        }
        for doc_id, text in enumerate(texts, start_id)
    ]


def edge_case_documents():
    """Return rows with null, empty, blank, tiny and very long texts, nulls in every column, and a duplicate."""
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "ÉÀ ß \x00 😀",
        "y" * 3000,
        random_text("long", 30_000),
    ]
    (duplicate_row,) = make_document_rows([random_text("repeated", 30)], 9100)
    return [
        *make_document_rows(texts, 9000),
        *make_document_rows(
            [random_text("bare", 30)], 9050, lang=None, source=None, n_chars=None
        ),
        *make_document_rows([random_text("unnumbered", 30)], doc_id=None),
        dict.fromkeys(duplicate_row),
        duplicate_row,
        duplicate_row,
    ]


def make_documents_df(spark, rows):
    return make_df(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df):
    """Add extra columns whose names could collide with an operator's own or break name resolution."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], lit("extra"))
    )


def sorted_tuples(rows, *columns):
    """Return the given columns of a DataFrame or list of dicts as tuples, in a deterministic order."""
    rows = (
        rows if isinstance(rows, list) else rows.select(*columns).toArrow().to_pylist()
    )
    return sorted((tuple(row[name] for name in columns) for row in rows), key=repr)
