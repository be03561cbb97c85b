"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import scratch_dir

# Bytes of a word (digits, letters, everything beyond ASCII) stay, with A-Z in
# lower case; all other bytes become blanks.
WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared scratch area and read it back.

    Later steps then start from files that survive a lost executor.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for a null."""
    return text.translate(WORD_BYTES).split() if text else []


def bytes_column(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes, null where it is null."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def map_rows(df: DataFrame, rows: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``rows`` (Arrow batch to a dict of columns) to every batch of ``df``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, ROWS_AT_ONCE):
                columns = rows(batch.slice(part, ROWS_AT_ONCE))
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


# Rows handled together inside a task; bounds the Python objects alive at a time.
ROWS_AT_ONCE = 500


def single_spaced(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text.

    Runs that are one space already are skipped, which is most of them.
    """
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def held_out(id_col: Column) -> Column:
    """A repeatable fifth of all ids, never used for training."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """``docs`` joined to at most ``most`` labelled rows per class, chosen by hash: ``id, text, label, weight``.

    Held-out ids and null labels are left out. ``weight`` restores the classes' true shares.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.where(~held_out(F.col("id")))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(most).withColumn(
        "weight", F.lit(n / min(n, most))) for k, n in sorted(counts.items())]
    picked = chosen[0] if chosen else known.withColumn("weight", F.lit(1.0))
    for c in chosen[1:]:
        picked = picked.unionByName(c)
    return docs.select(F.col(id_col).alias("id"), F.col("text")).join(F.broadcast(picked), "id")


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weighted logistic regression by Newton steps; the first coefficient is the intercept."""
    x = np.column_stack([np.ones(len(y)), x])
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ b)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b))
        step = np.linalg.solve(curve, x.T @ (weight * (y - p)) - ridge * b)
        b += np.clip(step, -5, 5)
    return b


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
