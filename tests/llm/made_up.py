"""Synthetic texts and DataFrames for tests."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "an er th ou ré ión ße ka mi lo tu ving sh ñe 語 ö".split()
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "score count bucket spans kept sketch n_tokens size row block weight class threshold epoch"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), edit_count):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_edge_case_texts() -> dict[int, str | None]:
    """Return edge-case texts keyed by id, including non-contiguous, negative and 64-bit ids."""
    rng = random.Random(1)
    base = random_text(rng, 120)
    passage = random_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE ",
        "two  words\x0b",
        "nul\x00 bytes" + "\x00" * 150,
        "▁mark  and   spaces"
        + " " * 40
        + "<s> <0x41> <|endoftext|> it's İß ΟΔΟΣ é 🦜\xa0\r\n",
        "a" * 700,
        "ab, " * 200,
        base,
        base,
        base.upper(),
        apply_random_edits(rng, base, 1),
        apply_random_edits(rng, base, 8),
        f"{random_text(rng, 30)}é{passage}é{random_text(rng, 30)}",
        f"{random_text(rng, 50)}ũ{passage}è. {passage}",
        random_text(rng, 100_000),
        *(random_text(rng, rng.randint(1, 80)) for _ in range(25)),
    ]
    return dict(zip([-7, 2**62, *range(0, 3000, 70)], texts))


def create_documents_df(
    spark: SparkSession, texts: dict[int, str | None], **columns: list
) -> DataFrame:
    """Load `texts` into three partitions, with duplicate rows, null ids and conflicting columns."""
    table = pa.table(
        {
            "doc_id": pa.array(texts, pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
            "lang": pa.nulls(len(texts), pa.string()),
            "source": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.nulls(len(texts), pa.int64()),
            **{
                name: pa.array(["extra"] * len(texts), pa.string())
                for name in CONFLICTING_COLUMNS
            },
            **columns,
        }
    )
    duplicate_rows = table.slice(max(len(texts) - 2, 0))
    null_id_rows = duplicate_rows.set_column(
        0, "doc_id", pa.nulls(len(duplicate_rows), pa.int64())
    )
    return spark.createDataFrame(
        pa.concat_tables([table, duplicate_rows, null_id_rows])
    ).coalesce(3)


def index_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by `doc_id`, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
