"""Helpers for building small test corpora. All words, texts and addresses are synthetic."""

import os
import random
import re

import duckdb

from tests.support import table

SYLLABLES = {
    "north": "ka ri mo tu le sa vi ko".split(),
    "south": "zel bra quo nix fal dro gue pho".split(),
    "east": "ша ми ро ку ле да во ни".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score label key row task draw bucket digest source part verdict held_out rank ids offset kept".split()


def generate_text(seed, num_words, language="north"):
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def with_conflicting_columns(df):
    """Add dummy columns whose names may conflict with an operator's internal columns."""
    return df.selectExpr(
        "*",
        *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns),
    )


def documents(spark, rows):
    """Create a documents DataFrame with conflicting columns from rows of id, text and optional language and length."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, lang string, n_chars long", rows)
    )


def query_duckdb(data_dir, table_name, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{os.path.join(data_dir, table_name)}.parquet'"
        )
        return connection.execute(query).fetchall()
