"""Small synthetic corpora for the tests."""

import os
import random
import re

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row hash content serial identity bits root size target weight score predicted label length "
    "offset sequence_id piece ids fingerprint keep_id kept n_tokens count lot mixed payload digest "
    "first rank cell group a.b x`y"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate text from random syllable-based words with a heavily skewed word frequency."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    syllables = "ka lo mi ne su ta ri vo pe du".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "One", "b"),
    (5, "one  TWO", "b"),
    (6, "One two\nthree, four. ÉÀ İ ß\xa0x   日本語 🙂 é \x00 \x1c", "é"),
    (7, "<s> </s> <unk> <|endoftext|> <|ENDOFTEXT|> it's 12,5% ▁mark", "B"),
    (8, "the same row twice over", "a"),
    (8, "the same row twice over", "a"),
    (9, "one id, this text", None),
    (9, "one id, and quite another text", None),
    (None, "a row that has no id", "b"),
    (None, "the same row twice over", "b"),
    (-5, " the same\trow twice over", "a"),
    (2**62, "the  same row twice\nover", "a"),
    (10, generate_text(1, 60_000), "a"),
    (11, "x" * 30_000 + " " * 3_000 + "ab" * 5_000, "b"),
]


def documents(spark, rows, clashing: bool = False) -> DataFrame:
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_duckdb_query(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).fetchall()
