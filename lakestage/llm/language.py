"""Language identification: averaged embeddings of hashed letter groups under a linear softmax.

The model is fitted by stochastic gradient descent on a bounded sample of labelled excerpts and then reads every
text whole. Because the softmax is linear in the average, each hashed group can carry its scores for all
languages, and a prediction is one table look-up per group and a mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = (2, 3, 4)  # bytes per letter group
BUCKETS_LOG2 = 14
PIECE = 1 << 18  # bytes of a text whose groups are held at a time
UNKNOWN = "und"
_BLANK_NON_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letter_groups(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all groups of neighbouring bytes in the lower-case text, ASCII non-letters read as spaces, a piece of the text at a time."""
    data = f" {text.lower()} ".encode("utf-8", "surrogatepass").translate(_BLANK_NON_LETTERS)
    for lo in range(0, len(data), PIECE):
        for n in GROUPS:
            b = np.frombuffer(data[lo : lo + PIECE + n - 1], np.uint8)
            value = np.zeros(max(0, len(b) - n + 1), np.uint32)
            for i in range(n):
                value = value * np.uint32(257) + b[i : i + len(value)]
            yield (value * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - BUCKETS_LOG2)


def group_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that the text's letter groups fall into, and the share of groups in each."""
    counts = np.zeros(1 << BUCKETS_LOG2, np.int64)
    for groups in letter_groups(text):
        counts += np.bincount(groups, minlength=len(counts))
    seen = np.flatnonzero(counts)
    return seen, counts[seen] / counts.sum()


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bucket x language
    bias: np.ndarray
    sharpness: float = 1.0  # makes the probabilities match held-back accuracy
    threshold: float = 0.0  # below this score a prediction is not to be trusted

    def logits(self, text: str) -> np.ndarray:
        seen, share = group_shares(text)
        return share @ self.scores[seen] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without letters or a model without languages."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = _softmax(self.logits(text)[None] * self.sharpness)[0]
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(texts: list[str], labels: list[str], *, width: int = 16, epochs: int = 12, rate: float = 2.0, precision: float = 0.99) -> LanguageModel:
    """Fit embeddings and softmax by SGD; one excerpt in five is held back to calibrate the scores.

    The sharpness minimises the held-back log loss. The threshold is the lowest score from which on
    held-back predictions are right with at least the given precision.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1, 0)), np.zeros(0))
    rng = np.random.default_rng(7)
    size = 1 << BUCKETS_LOG2
    y = np.array([languages.index(v) for v in labels])
    order = rng.permutation(len(texts))
    held = order[: len(order) // 5]
    train = order[len(order) // 5 :]
    shares = [group_shares(t) for t in texts]
    embed = rng.normal(0, 0.1, (size, width)).astype(np.float32)
    weights = rng.normal(0, 0.1, (width, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(train), 32):
            rows = train[at : at + 32]
            share = np.zeros((len(rows), size), np.float32)
            for row, i in enumerate(rows):
                share[row, shares[i][0]] = shares[i][1]
            mean = share @ embed
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            seen = np.flatnonzero(share.any(0))
            # An average spreads its gradient thinly over the groups of a text; the factor makes up for that.
            embed[seen] -= 50 * step * (share[:, seen].T @ (error @ weights.T))
            weights -= step * (mean.T @ error)
            bias -= 0.1 * step * error.sum(0)
    model = LanguageModel(languages, embed @ weights, bias)
    if len(held):
        logits, truth = np.stack([model.logits(texts[i]) for i in held]), y[held]
        loss = lambda s: -np.log(_softmax(logits * s)[np.arange(len(held)), truth] + 1e-12).mean()
        model.sharpness = float(min(np.geomspace(0.1, 10, 41), key=loss))
        p = _softmax(logits * model.sharpness)
        score, right = p.max(1), p.argmax(1) == truth
        down = np.argsort(-score)
        good = np.flatnonzero(np.cumsum(right[down]) >= precision * np.arange(1, len(held) + 1))
        model.threshold = float(score[down[good[-1]]]) if len(good) else 1.0
    return model


def labelled_excerpts(docs: DataFrame, per_language: int = 1500, length: int = 800) -> tuple[list[str], list[str]]:
    """Up to ``per_language`` excerpts of at most ``length`` characters for every value of ``lang``, from all over the texts.

    Rows are drawn by a hash, so the same table gives the same sample. Only the excerpts reach the driver.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], []
    draw = F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 1.2 * per_language / n)]), F.col("lang"))
    room = F.greatest(F.length("text") - length, F.lit(0))
    start = (F.pmod(F.xxhash64("doc_id"), room + 1) + 1).cast("int")
    chosen = usable.where(draw < share).select("lang", F.substring("text", start, F.lit(length)).alias("text"), draw.alias("draw"))
    rows = sorted(chosen.collect(), key=lambda r: (r["lang"], r["draw"], r["text"]))
    taken: dict[str, int] = {}
    kept = [r for r in rows if taken.setdefault(r["lang"], 0) < per_language and not taken.update({r["lang"]: taken[r["lang"]] + 1})]
    return [r["text"] for r in kept], [r["lang"] for r in kept]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct column ``language``: ``lang_pred``, ``score`` (0 to 1) and ``trusted``.

    Every text is read whole. Null texts and texts without letters are ``und`` with score 0, not trusted. Rows stay as they are,
    repeated ones too, and equal texts get equal results. A column named ``language`` is replaced.
    """

    @F.pandas_udf("lang_pred string, score double, trusted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [model.predict(t) for t in texts]
        out = pd.DataFrame(rows, columns=["lang_pred", "score"])
        out["trusted"] = (out["score"] >= model.threshold) & (out["lang_pred"] != UNKNOWN)
        return out

    return docs.withColumn("language", predict("text"))
