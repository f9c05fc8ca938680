"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Tie TIE tie"]
EDGE_CASE_TEXTS += [
    "nul\x00byte and\u00a0no-break space",
    "ÄÖÜ 東京 😀 ▁mark",
    "a\r\nb\n\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "digest",
    "rank",
    "size",
    "shard",
    "label",
    "component",
    "spans",
    "match",
    "ids",
    "part",
)


def generate_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def generate_sentence(seed: int, length: int, vocab_size: int = 5000) -> str:
    return " ".join(generate_words(seed, length, vocab_size))


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 2,
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with the operators' internal names."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(num_partitions)


def record_calls(monkeypatch, module, name: str, measure: Callable) -> list:
    """Spy on a module's function and return a list that records `measure(*args)` for each call."""
    original, measurements = getattr(module, name), []
    monkeypatch.setattr(
        module,
        name,
        lambda *args: measurements.append(measure(*args)) or original(*args),
    )
    return measurements


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
