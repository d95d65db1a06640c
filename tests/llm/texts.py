"""Small test corpora. All texts are synthetic, and the malformed-looking ones are intentional."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from demandlab.llm.tokens.encoder import read_vocabulary
from demandlab.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's  two spaces,\ttabs\r\nand a last blank ",
    "He said:'re'll we've 12345 67.8!!!",
    "before<|endoftext|>after <|startoftext|> <|endof text|>",
    "İSTANBUL ΟΔΟΣ Straße é ́x ≠ ÿµ",
    "no  break  　 here\u0085 \x1c ᠎ end",
    "漢字だけの文章には空白がない" * 9,
    "👩‍👩‍👧 🙂🙂 \x00 � ▁ ▁▁",
    "z" * 700,
    "left" + " " * 300 + "right",
]
_FRAGMENTS = [
    *"ab .,'\n\t1é▁漢🙂İΣ ́ ",
    *[
        "  ",
        "\n\n",
        "'s",
        "'re",
        " the",
        "ing",
        "Über",
        "<|endoftext|>",
        "====",
        "\r\n",
    ],
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate lines of random pseudo-words, with distinct text for each seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "ci",
        "dö",
        "el",
        "fu",
        "gra",
        "hi",
        "ké",
        "lo",
        "mun",
        "or",
        "st",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def generate_fuzz_text(seed: int, n_fragments: int) -> str:
    """Concatenate random fragments that exercise tokenizer boundary rules."""
    return "".join(random.Random(seed).choices(_FRAGMENTS, k=n_fragments))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns whose names collide with those used by the operator under test."""
    return df.withColumns({name: lit("own") for name in names})


def reference_token_ids(
    vocabulary: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode unchunked texts directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
