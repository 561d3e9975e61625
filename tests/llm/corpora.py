"""Small test corpora. All text is synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "label weight key row range place shard spans score fingerprint start length ids token count "
    "item_id root node least signature copy_no fold kind"
).split()

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "the same text twice"),
    (4, "the same text twice"),
    (5, "the same text twice"),
    (5, "another text under one id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "Ünïcödé\u00a0ΣΟΦΟΣ 你好 😀\r\n\x00\x0b\x1c end"),
    (2**63 - 1, "x" * 20_000 + " " + " ".join(f"w{i % 977}" for i in range(30_000))),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def labels(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int")


class ZipfTextGenerator:
    """Generates random text from a synthetic vocabulary with Zipf-distributed word frequencies."""

    def __init__(
        self, seed: int, vocabulary: int = 2000, letters: str = string.ascii_lowercase
    ):
        self.random = random.Random(seed)
        lengths = (self.random.randint(2, 9) for _ in range(vocabulary))
        self.vocabulary = [
            "".join(self.random.choices(letters, k=length)) for length in lengths
        ]
        self._weights = [1 / (rank + 2) for rank in range(vocabulary)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
