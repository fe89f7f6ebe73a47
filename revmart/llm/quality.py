"""Quality scores from compression: does a text pack better beside good or beside bad examples?

Two zstandard dictionaries are filled with labelled text, one with good and one
with bad.  A text is cut into blocks; each is compressed once with either
dictionary.  The difference of the two total sizes, divided by their sum, says
which examples the text resembles; a logistic curve fitted on other labelled
text turns it, together with the text's length, into the probability of label 1.
A few words can lean only a little to either side.  The length tells them apart from
a page that leans as little, which resembles no good example.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm.rows import bound_batches, free_reserves
from revmart.session import written

BLOCK_BYTES = 512
#: Blocks of labelled text that fill each dictionary, and documents that fit the curve: all that the driver ever holds.
DICTIONARY_BLOCKS = 4000
CALIBRATION_DOCS = 4000
#: Labelled rows of either label that training looks at, chosen by their key's hash before any text is read.
TRAINING_DOCS = 8000
LEVEL = 6
#: Added to the compressed sizes, so that a few words do not lean as far as a page.
STEADY_BYTES = 200
KEEP_SCORE = 0.7


@lru_cache(maxsize=2)
def _packers(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    out = []
    for words in (good, bad):
        held = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_checksum=False))
    return out


def lean(text: bytes | None, good: bytes, bad: bytes) -> float:
    """From -1 to 1: above 0 where the text packs better beside good examples; 0 for null and empty texts."""
    if not text:
        return 0.0
    blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    with_good, with_bad = (sum(len(p.compress(b)) for b in blocks) for p in _packers(good, bad))
    return (with_bad - with_good) / (with_bad + with_good + STEADY_BYTES)


def log_length(text: bytes) -> float:
    """Doublings of the text's length from one byte on."""
    return math.log2(len(text))


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the logistic curve. The whole text is scored, nothing but the text.

    ``shortest`` and ``longest`` are the lengths (as ``log_length``) that the curve was fitted on; it is not carried on beyond them.
    """

    good: bytes
    bad: bytes
    slope: float
    offset: float
    length_slope: float = 0.0
    shortest: float = 0.0
    longest: float = 0.0

    def score_text(self, text: bytes | None) -> float:
        if not text:
            return 0.0
        length = max(self.shortest, min(self.longest, log_length(text)))
        at = self.slope * lean(text, self.good, self.bad) + self.length_slope * length + self.offset
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, at))))

    def score(self, text: Column) -> Column:
        """Probability of label 1; 0 for null and empty texts, which hold nothing good."""
        own = self
        bound_batches()

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                free_reserves()
                yield texts.map(own.score_text).astype(float)

        return scored(text.cast("binary"))


def fit_curve(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """A slope for each column of ``inputs``, then the offset, of the likeliest logistic curve.

    They are held back a little, so that separable labels give finite values.
    """
    scale = np.abs(inputs).max(axis=0, initial=0)
    scale[scale == 0] = 1.0
    x = np.column_stack([inputs / scale, np.ones(len(inputs))])
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * (x @ w)).sum() + 0.5e-2 * w @ w

    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - labels) + 1e-2 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), grad)
        while loss(w - step) > loss(w) and np.abs(step).max() >= 1e-9:
            step /= 2
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return w / np.append(scale, 1.0)


def training_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The texts and labels of up to ``TRAINING_DOCS`` rows of either label, written once.

    Only keys and labels are sorted, to find the rows with the smallest hashes.  They are few enough to be sent
    to where the texts lie, so texts do not move but for the chosen ones.
    """
    rows = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    chosen = [rows.where(F.col("label") == k).orderBy(F.xxhash64("_key"), "_key").limit(TRAINING_DOCS) for k in (0, 1)]
    few = F.broadcast(chosen[0].union(chosen[1]))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias(text)).join(few, "_key")
    return written(texts.select(text, F.col("label").alias(label)), "training-texts")


def fit(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on rows with a text and a label 0 or 1; other rows are ignored.

    Bounded samples, chosen by the text's hash, leave the cluster: per label ``DICTIONARY_BLOCKS`` blocks, cut
    from anywhere in the texts, and ``CALIBRATION_DOCS`` documents of other texts.  Without examples of
    both labels every text scores the share of label 1 (one half without any labels).
    """
    rows = labelled.select(F.col(text).cast("binary").alias("text"), F.col(label).cast("int").alias("label"))
    rows = rows.where("octet_length(text) > 0 and label in (0, 1)").dropDuplicates(["text", "label"]).withColumn("pick", F.xxhash64("text"))
    blocks = rows.where("pmod(pick, 2) = 0").withColumn("at", F.explode(F.sequence(F.lit(0), F.octet_length("text") - 1, F.lit(BLOCK_BYTES))))
    blocks = blocks.select("label", F.expr(f"substring(text, at + 1, {BLOCK_BYTES})").alias("block"))
    words = {
        k: b"".join(bytes(r.block) for r in blocks.where(F.col("label") == k).orderBy(F.xxhash64("block"), "block").limit(DICTIONARY_BLOCKS).collect())
        for k in (1, 0)
    }
    if not words[0] or not words[1]:
        share = labelled.agg(F.avg(F.col(label).cast("double"))).first()[0]
        share = min(max(0.5 if share is None else share, 1e-6), 1 - 1e-6)
        return QualityModel(words[1], words[0], 0.0, math.log(share / (1 - share)))

    @F.pandas_udf("double")
    def leans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: lean(t, words[1], words[0]))

    sample = rows.where("pmod(pick, 2) = 1").orderBy(F.xxhash64("pick")).limit(CALIBRATION_DOCS)
    seen = sample.select(leans("text").alias("lean"), F.log2(F.octet_length("text")).alias("length"), "label").toPandas()
    if seen["label"].nunique() < 2:
        return QualityModel(words[1], words[0], 100.0, 0.0)
    slope, length_slope, offset = map(float, fit_curve(seen[["lean", "length"]].to_numpy(), seen["label"].to_numpy()))
    return QualityModel(words[1], words[0], slope, offset, length_slope, seen["length"].min(), seen["length"].max())
