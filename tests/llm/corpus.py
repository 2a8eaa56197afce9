"""Small test corpora and helpers. All texts are synthetic."""

import random
import struct
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's 12.5%, isn't it?!  They'll   see.\n\n\nNew line \n next\tone ",
    "Été déjà, naïve  café.  é, ΟΔΟΣ. Straße İstanbul 　 x\u0085 y\x1c z",
    "日本語のテキスト。 한국어 текст 🙂🙂 \U0001d11e, हिन्दी ▁ mark▁ here",
    "<|endoftext|> inside <|startoftext|>, and a \x00 null",
    "a" * 5000,
    "=" * 301 + " " * 77 + "\n" * 9,
    " ".join(f"word{i % 977}." for i in range(40_000)),
]
# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "ids n_tokens start score kept spans rank words n_words component_id lang_pred prefix block "
    "host verdict secrets _source _salt _record _suffix _features _text_key _candidate_for"
).split()


def make_edge_case_documents() -> list[Document]:
    """Return the edge-case texts plus a duplicate row and reused, null and negative IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (4, "other"),
        (None, "no id"),
        (-7, "below 0"),
    ]


def table(
    spark: SparkSession, documents: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of documents that also has columns with conflicting names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
    }
    return make_df_with_conflicting_columns(spark, columns).repartition(partitions)


def make_df_with_conflicting_columns(
    spark: SparkSession, columns: dict[str, pa.Array]
) -> DataFrame:
    """Build a DataFrame of ``columns`` plus extras whose names or types could break operators."""
    filler = pa.array(["clash"] * len(next(iter(columns.values()))), pa.string())
    df = spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, filler))
    )
    return df.withColumn("a.map", create_map(lit("cannot be"), lit("hashed")))


def read_documents(data_dir: str) -> list[Document]:
    """Read ``(doc_id, text)`` pairs from the ``documents`` table in ``data_dir``."""
    arrow_table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist()))


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ko mi ne su ra lo ven dar shi"
) -> str:
    """Generate random words from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether any node in the physical plan requires a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
