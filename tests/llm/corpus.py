"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "It's what they'll say, isn't it?  We've  \n\n  seen 'em: 3.14, 1,000.",
    "before<|endoftext|>after \n\n<|endoftext|> <|startoftext|><|endof <s> </s>",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul é 中文没有空格。 😀👩‍👩‍👧 a  b　 c  d\u0085 e",
    "a literal ▁ mark, a \x00 and a \x1c",
    "a" * 3000,
    " " * 700 + "x",
    "0123456789" * 40,
]

# Generate short texts from fragments that exercise tokenizer splitting rules.
edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [
            *"aelrstvAé中1.,!' \n\t ́😀<|",
            "  ",
            "\n\n",
            "'ll",
            "'re",
            "the",
            "<|endoftext|>",
        ]
    )
    | strategies.characters(exclude_categories=["Cs"]),
    max_size=25,
).map("".join)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    langs: Sequence[str | None] | None = None,
    sources: Sequence[str | None] | None = None,
    partitions: int = 3,
) -> DataFrame:
    """Create a documents DataFrame. By default, IDs start at 0 and language and source are null."""
    nulls = [None] * len(texts)
    columns = [
        list(ids or range(len(texts))),
        list(texts),
        langs or nulls,
        sources or nulls,
    ]
    return spark.createDataFrame(
        pa.table(columns, schema=DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or internal columns."""
    return df.withColumns({name: F.lit("clash") for name in names})


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ra tu ne so vi da pe"
) -> str:
    """Generate seeded random text in which repeated phrases are very unlikely."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )
