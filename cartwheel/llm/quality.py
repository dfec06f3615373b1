"""Document quality by a regularised quadratic discriminant.

Each text is reduced to a dozen transformed statistics. Each class (good, poor) gets a mean and a
covariance shrunk towards the pooled one and towards its diagonal; a text's score is the logistic
of the difference of the two Gaussian log densities, with Mahalanobis distances taken through
Cholesky factors that are computed once. Labels only enter through sums over all labelled rows,
so training never holds more than a few small matrices.

Null or empty texts get the statistics of a text without words, and so a score. Labels that are
null or other than 0 and 1 are not learned from. When a class has no labelled text, every score
is the share of good labels (0.5 without labels). Repeated rows are scored, and counted, each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import documents, labels
from cartwheel.llm.wordhash import mix, slices, span_hashes, text_bytes, word_bounds
from cartwheel.session import ensure_checkpoint_dir

STATISTICS = [
    "log words", "log word length", "capitals", "symbols", "digits", "distinct words",
    "repeated neighbours", "words without letters", "doubled symbols", "log line length",
    "words ending in symbols", "non-ASCII",
]
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT
# Full stops and commas end words in any good prose; other signs rarely do.
_STOP = np.isin(_BYTES, [ord(c) for c in ".,"])


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for every text; shares are taken to their square root, which
    spreads small values and keeps rare signs visible."""
    data, bounds = text_bytes(column)
    starts, ends, rows = word_bounds(data, bounds)
    n = len(bounds) - 1
    words = np.diff(rows).astype(float)

    def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        out, full = np.zeros(len(at) - 1), np.flatnonzero(at[1:] > at[:-1])
        if len(full):
            out[full] = np.add.reduceat(values, at[full], dtype=np.int64)
        return out

    upper = _UPPER[data]
    # Capital Latin letters with accents are the byte C3 followed by 80 to 9E.
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    symbol, letter = _SYMBOL[data], _LETTER[data]
    double = symbol.copy()
    double[:1] = False
    double[1:] &= data[1:] == data[:-1]
    solid = np.maximum(per_text(data > 32, bounds), 1)
    letters = np.maximum(per_text(letter, bounds), 1)
    per_word = np.maximum(words, 1)

    hashes = span_hashes(data, starts, ends)
    text_of = np.repeat(np.arange(n), np.diff(rows))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    keys = np.sort(mix(hashes + text_of.astype(np.uint64)) >> np.uint64(24) | text_of.astype(np.uint64) << np.uint64(40))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=n).astype(float)
    # The white space up to the next word holds no letters.
    bare = ~np.logical_or.reduceat(letter, starts) if len(starts) else np.zeros(0, bool)
    last = data[ends - 1] if len(ends) else data[:0]
    odd_end = _SYMBOL[last] & ~_STOP[last]
    lines = per_text(data == 10, bounds) + 1
    shares = [
        per_text(upper, bounds) / letters,
        per_text(symbol, bounds) / solid,
        per_text(_DIGIT[data], bounds) / solid,
        # Distinct words grow about as this power of a text's length.
        distinct / per_word**0.85,
        per_text(same, rows) / per_word,
        per_text(bare, rows) / per_word,
        per_text(double, bounds) / solid,
        per_text(odd_end, rows) / per_word,
        per_text(data >= 128, bounds) / solid,
    ]
    roots = [np.sqrt(x) for x in shares]
    logs = [np.log1p(words), np.log1p(solid / per_word), np.log1p(words / lines)]
    return np.stack([*logs[:2], *roots[:7], logs[2], *roots[7:]], axis=1)


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats = np.concatenate([np.zeros((0, len(STATISTICS))), *(text_statistics(part.column(1)) for part in slices(batch, 1))])
        values = pa.FixedSizeListArray.from_arrays(pa.array(stats.ravel()), len(STATISTICS))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), values.cast(pa.list_(pa.float64()))], names=["doc_id", "stats"]
        )


@dataclass
class Discriminant:
    """Per class (poor, good): mean, inverse Cholesky factor of the shrunk covariance, and log
    density at the mean plus log prior; `constant` is the score when a class is missing."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]
    constant: float | None = None

    def score(self, stats: np.ndarray, softness: float) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(stats), self.constant)
        density = [
            offset - 0.5 * (((stats - mean) @ factor.T) ** 2).sum(1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / softness, -700, 700)))


def fit_discriminant(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], pooled_share: float, diagonal_share: float) -> Discriminant:
    """Fit from each class's row count, sum and sum of outer products of the statistics."""
    total = sum(m[0] for m in moments.values())
    if min((moments[k][0] if k in moments else 0) for k in (0, 1)) < 2:
        good = moments[1][0] / total if 1 in moments else 0.0
        return Discriminant([], [], [], good if total else 0.5)
    means, spreads = {}, {}
    for k, (n, first, second) in moments.items():
        means[k] = first / n
        spreads[k] = second / n - np.outer(means[k], means[k])
    pooled = sum(moments[k][0] * spreads[k] for k in (0, 1)) / total
    out = Discriminant([], [], [])
    for k in (0, 1):
        spread = (1 - pooled_share) * spreads[k] + pooled_share * pooled
        spread = (1 - diagonal_share) * spread + diagonal_share * np.diag(np.diag(spread))
        lower = np.linalg.cholesky(spread + 1e-5 * np.eye(len(spread)))
        out.means.append(means[k])
        out.factors.append(np.linalg.inv(lower))
        out.offsets.append(float(np.log(moments[k][0] / total) - np.log(np.diag(lower)).sum()))
    return out


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and class: rows, sum and sum of outer products."""
    width = len(STATISTICS)
    sums = np.zeros((2, 1 + width + width * width))
    for batch in batches:
        x = batch.column("stats").flatten().to_numpy().reshape(-1, width)
        y = batch.column("quality").to_numpy(zero_copy_only=False)
        for k in (0, 1):
            own = x[y == k]
            sums[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
    yield pa.RecordBatch.from_arrays(
        [pa.array([0, 1], pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], names=["class", "sums"]
    )


def _statistics(docs: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_with_statistics, "doc_id long, stats array<double>").checkpoint()


def fit_quality(stats: DataFrame, labelled: DataFrame, learn_from: Column | None, pooled_share: float, diagonal_share: float) -> Discriminant:
    """Fit to the statistics (doc_id, stats) of the rows of `labelled` that pass `learn_from`."""
    marks = labelled.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    if learn_from is not None:
        marks = marks.where(learn_from)
    rows = (
        stats.join(marks, "doc_id").select("stats", "quality").mapInArrow(_moments, "class int, sums array<double>")
        .select("class", F.posexplode("sums")).groupBy("class", "pos").agg(F.sum("col").alias("value"))
        .orderBy("class", "pos").collect()
    )  # two classes of 1 + 12 + 144 sums, whatever the input
    width = len(STATISTICS)
    moments = {}
    for k in (0, 1):
        sums = np.array([r["value"] for r in rows if r["class"] == k])
        if len(sums) and sums[0]:
            moments[k] = (sums[0], sums[1 : 1 + width], sums[1 + width :].reshape(width, width))
    return fit_discriminant(moments, pooled_share, diagonal_share)


def score_quality(
    docs: DataFrame,
    labelled: DataFrame,
    learn_from: Column | None = None,
    pooled_share: float = 0.5,
    diagonal_share: float = 0.3,
    softness: float = 4.0,
) -> DataFrame:
    """(doc_id, score) for every row of `docs` (doc_id, text), learned from the rows of
    `labelled` (doc_id, quality) whose doc_id passes `learn_from`. A higher score means that
    quality 1 is likelier. `softness` divides the log density difference, which overstates
    certainty when statistics are not quite Gaussian."""
    stats = _statistics(docs)
    model = fit_quality(stats, labelled, learn_from, pooled_share, diagonal_share)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("stats").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x, softness))], names=["doc_id", "score"])

    return stats.mapInArrow(scored, "doc_id long, score double")


def keep_good(
    docs: DataFrame,
    labelled: DataFrame,
    learn_from: Column | None = None,
    least: float = 0.3,
    pooled_share: float = 0.5,
    diagonal_share: float = 0.3,
    softness: float = 4.0,
) -> DataFrame:
    """The rows of `docs` that score at least `least`, with all their columns. Texts are scored
    where they are read, not shuffled."""
    model = fit_quality(_statistics(docs), labelled, learn_from, pooled_share, diagonal_share)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(model.score(text_statistics(part.column("text")), softness) >= least))

    return docs.mapInArrow(good, docs.schema)


def fold(column: str, folds: int) -> Column:
    """Which of `folds` parts a row belongs to, by the CRC-32 of its id written as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out (labels of these documents are not learned
    from), score between 0 and 1, and predicted, 1 from a score of 0.3."""
    scores = score_quality(documents(spark, sf_dir), labels(spark, sf_dir), fold("doc_id", 5) != 0)
    return scores.select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
