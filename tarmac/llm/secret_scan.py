"""Credentials in text, with false positives removed by a random forest.

Long tokens are candidates, and so is every value assigned to a credential's name. The forest sees their length, how they change between
kinds of characters, how much of them common words cover, where the text comes from
and which words stand around them, and learns from labelled findings.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import bytes_column, map_rows

CANDIDATE = re.compile(rb"(?<![A-Za-z0-9_+/=.-])(?=[A-Za-z_+/=.-]*[0-9])[A-Za-z0-9_+/=.-]{16,}")
# Words that mark a credential when a value is assigned to them.
NAMES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "private_key")
# What stands between a name and its value: closing quotes, a type, and the sign itself.
SIGN = r"""\\*["'`]?\]?[ \t]*(?::[ \t]*[\w.\[\]|?]+[ \t]+(?==[ \t]))?[:=]+>?"""
# A quoted value ends at its quote. One without quotes ends with its line, a comment or the next assignment.
ASSIGNED = re.compile((rf"(?i)(?:{'|'.join(NAMES)}){SIGN}" + r"""(?:\s*[bfru]{0,2}(?P<quote>\\*["'`])(?P<quoted>(?:\\.|[^\\\n])+?)(?P=quote)"""
                       r"""|[ \t]*\\*["'`]?(?P<bare>[^\s"'`](?:(?!\s\#|\s[\w.-]+[:=])[^\n])*))""").encode())
LINE_START = re.compile(rb"""(?:^|\n)[ \t]*(?:-[ \t]+|export[ \t]+)?["']?[\w.-]*$""")
# Parts of readable names and placeholders, which credentials do not contain.
COMMON = ("example", "test", "sample", "dummy", "change", "your", "user", "name", "mail", "http", "www", "file", "path",
          "image", "version", "release", "config", "default", "index", "page", "data", "code", "table", "value")
# Values that stand for a credential to be filled in.
PLACEHOLDER = (r"(?s)\A(?:(?i:(?:.*[^a-z])?(?:your|example|placeholder|redacted|dummy)(?:[^a-z].*)?|change_?me|none|null|true|false"
               r"|undefined|[x*.]+)|<.*>|\$\{.*\}|\$\(.*\)|\$[A-Z_]+|\{\{.*\}\})\z")
NEAR_BUCKETS, PATH_BUCKETS = 24, 8
FINDINGS = "path string, start long, value string, before string, after string, features array<double>"


def _kind(byte: int) -> int:
    return 0 if 48 <= byte <= 57 else 1 if 97 <= byte <= 122 else 2 if 65 <= byte <= 90 else 3


def features(value: bytes, before: list[bytes], after: list[bytes], path: str) -> list[float]:
    kinds, counts, low = [_kind(b) for b in value], Counter(value), value.lower()
    moves = Counter(zip(kinds, kinds[1:]))
    covered = sum(len(w) for w in COMMON if w.encode() in low)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    near, places = [0.0] * NEAR_BUCKETS, [0.0] * PATH_BUCKETS
    for word in before + after:
        near[zlib.crc32(word.lower()) % NEAR_BUCKETS] = 1.0
    places[zlib.crc32(path.encode()) % PATH_BUCKETS] = 1.0
    return [float(len(value)), entropy, covered / len(value), *(kinds.count(k) / len(value) for k in range(4)),
            *(moves[a, b] / len(value) for a in range(4) for b in range(4)), *near, *places]


def assigned_values(text: bytes) -> list[tuple[int, int]]:
    """Where the values assigned to credentials' names start and stop."""
    spans, low = [], text.lower()
    if not any(name.encode() in low for name in NAMES):
        return spans
    for m in ASSIGNED.finditer(text):
        start, stop = m.span("quoted" if m["quoted"] else "bare")
        if m["bare"] and not LINE_START.search(b"\n" * (m.start() < 80) + text[max(0, m.start() - 80):m.start()]):
            stop = start + len(m["bare"].split(None, 1)[0].rstrip(b",;)]}") or m["bare"][:1])  # amid other text: one word
        spans.append((start, start + len(text[start:stop].rstrip())))
    return spans


def candidates(text: bytes) -> list[tuple[int, int]]:
    """Assigned values, and long tokens that are no part of a one-word value."""
    values = assigned_values(text)
    taken = [(a, b) for a, b in values if len(text[a:b].split()) == 1]
    found, at = set(values), 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            found.add(m.span())
    return sorted(found)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path: Column | None = None) -> DataFrame:
    """Every value of a credential's name and every other token of 16 or more characters with a digit.

    Returns ``id`` and the ``FINDINGS`` columns.

    ``start`` counts bytes. Null and empty texts have none; a null path counts as empty.
    """
    place = F.lit("") if path is None else F.coalesce(path.cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), place.alias("path"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> dict:
        found = []
        for text, where in zip(bytes_column(batch, "text"), batch.column("path").to_pylist()):
            here = []
            for start, stop in candidates(text or b""):
                # Text around the finding; a cut character at either end is dropped.
                value, before, after = text[start:stop], text[max(0, start - 60):start], text[stop:stop + 60]
                here.append({"path": where, "start": start, "value": value.decode(),
                             "before": before.decode(errors="ignore"), "after": after.decode(errors="ignore"),
                             "features": features(value, re.findall(rb"\w+|[^\w\s]", before)[-3:],
                                                  re.findall(rb"\w+|[^\w\s]", after)[:2], where)})
            found.append(here)
        return {"id": batch.column("id"), "found": found}

    nested = map_rows(rows, run, f"id {kind}, found array<struct<{FINDINGS.replace(' ', ':').replace(',:', ',')}>>")
    return nested.select("id", F.inline("found"))


def assigned_credentials(findings: DataFrame) -> Column:
    """Label findings by the way they are written: 1 real, 0 not, null where that does not tell.

    Values of a credential's name are real, in code, JSON, YAML and settings alike, unless
    they are placeholders. Without quotes, plain words and expressions stay open. Elsewhere
    numbers and host names are not real; all other tokens stay open.
    """
    value, before = F.col("value"), F.col("before")
    named = before.rlike(rf"(?i)(?:{'|'.join(NAMES)}){SIGN}\s*[bfru]{{0,2}}(?:\\*[\"'`])?\z")
    open_ended = ~before.rlike(r"[\"'`]\z") & value.rlike(r"\A[a-z]+\z|[\s()]")
    return (F.when(value.rlike(PLACEHOLDER), 0.0).when(named & ~open_ended, 1.0)
            .when(~named & value.rlike(r"\A(?:[0-9][0-9.,:/+-]*|[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2,6}\.?)\z"), 0.0))


def score_findings(findings: DataFrame, labelled: DataFrame, *, most: int = 20_000, trees: int = 20,
                   depth: int = 6) -> DataFrame:
    """Add ``score``, the probability that a finding is a real credential.

    ``labelled`` has ``features`` and ``label`` (1 real, 0 not; null ignored); at most
    ``most`` rows, chosen by hash, train the forest. With a single class, or no
    labels at all, every finding gets that class's label, or 0.5.
    """
    known = labelled.select("features", F.col("label").cast("double").alias("label")).dropna()
    sample = known.orderBy(F.xxhash64("features"), "label").limit(most).withColumn("vector", array_to_vector("features"))
    classes = [r.label for r in known.select("label").distinct().collect()]
    if len(classes) < 2:
        return findings.withColumn("score", F.lit(classes[0] if classes else 0.5))
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=trees, maxDepth=depth, seed=1)
    model = forest.fit(sample)
    scored = model.transform(findings.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("score", vector_to_array("probability")[1]).drop(
        "vector", "rawPrediction", "probability", "prediction")
