"""Telling clean prose from junk without hand-made labels.

Simple heuristics vote on every document: good, bad or no opinion. They overlap and err, so
expectation-maximisation estimates how often each is right from how they agree over the whole
corpus, and gives every pattern of votes a probability of being good. These posteriors train a
linear scorer on hashed word shapes, which also judges documents on which few heuristics speak.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent short words of English, German, French and Spanish prose.
COMMON = "the of and to in is that der die und das ist von le la les des et un que el los de en con para".split()
# Signs that stand alone between the cells of tables and lists.
BARS = ["|", "-", "*", "/", ">", "#", "+", "=", "•", "·", "–"]
# Texts with fewer words are too short for shares of words to mean much.
LEAST_WORDS = 20
# Documents that train the scorer. The accuracies of heuristics come from all documents.
TRAINING_DOCUMENTS = 20_000
HASHED_SHAPES = 1 << 14
EM_STEPS = 200


def votes(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """``docs`` with a column for each heuristic: 1 for good, 0 for bad, -1 for no opinion.

    They look at signs in a row, words in capitals, signs that stand alone, common words, words
    said twice in a row and repeated lines, each as a share of all words or lines. Few words give
    no opinion.
    """
    text, words = F.coalesce("text", F.lit("")), F.col("__words")
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")
    n_words = F.when(F.size(words) >= LEAST_WORDS, F.size(words))
    n_lines = F.when(F.size(lines) >= 4, F.size(lines))
    measures = {
        "symbols": (F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]{2,}")) / n_words, 0.05, 0.2),
        "capitals": (F.regexp_count(text, F.lit(r"\p{Lu}{3,}")) / n_words, 0.05, 0.3),
        "bars": (F.size(F.filter(words, lambda w: w.isin(BARS))) / n_words, 0.05, 0.2),
        "uncommon": (1 - F.size(F.filter(words, lambda w: w.isin(COMMON))) / n_words, 0.9, 0.97),
        "stutter": (F.size(_repeated(words)) / n_words, 0.05, 0.2),
        "repeats": (1 - F.size(F.array_distinct(lines)) / n_lines, 0.1, 0.5),
    }
    vote = {n: F.when(x > bad, 0).when(x < good, 1).otherwise(-1) for n, (x, good, bad) in measures.items()}
    return docs.withColumn("__words", F.split(text, " ")).withColumns(vote).drop("__words"), list(vote)


def _repeated(words: Column) -> Column:
    """A sign for each word that equals the one before it."""
    same = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.when(a == b, "="))
    return F.filter(same, lambda x: x.isNotNull())


def estimate(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EM over vote patterns: the probability that each is good, and each heuristic's accuracies.

    ``patterns`` has a row for each pattern and -1 where a heuristic has no opinion; ``counts``
    says how many documents have it. Accuracies are the chance of a right vote on good and on bad
    documents, given a vote. It starts from the share of good votes, so heuristics are taken to
    be right more often than wrong. A pattern without any vote gets the share of good documents.
    """
    said, good = patterns >= 0, patterns == 1
    p = (good.sum(1) + 0.5) / (said.sum(1) + 1)
    for _ in range(EM_STEPS):
        w1, w0 = counts * p, counts * (1 - p)
        right = np.stack([
            (w1 @ good + 0.9) / (w1 @ said + 1), (w0 @ (said & ~good) + 0.9) / (w0 @ said + 1)
        ]).clip(0.01, 0.99)
        prior = np.clip(w1.sum() / counts.sum(), 0.01, 0.99)
        odds = np.log(prior / (1 - prior)) + np.where(
            good, np.log(right[0] / (1 - right[1])), np.where(said, np.log((1 - right[0]) / right[1]), 0.0)
        ).sum(1)
        new = 1 / (1 + np.exp(-odds))
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
    return new, right


def shapes(text: Column | str) -> Column:
    """The words of a text with longer runs of letters and digits reduced to one sign each.

    Words of up to three letters, signs and case stay, so ``Thntblere,`` becomes ``Aa,``. A word
    that equals the one before adds an equals sign.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    short = F.regexp_replace(F.regexp_replace(text, r"\p{Ll}{4,}", "a"), r"\p{Lu}{2,}", "AA")
    words = F.split(F.regexp_replace(short, r"\p{N}+", "0"), " ")
    return F.concat(F.filter(words, lambda w: w != ""), _repeated(F.split(text, " ")))


@dataclass
class QualityModel:
    """A fitted scorer with the ``accuracies`` of the heuristics that taught it."""

    accuracies: dict[str, tuple[float, float]]
    scorer: LogisticRegressionModel | None

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add column ``name``, the probability that ``text`` is clean; 0 for a text without words."""
        if self.scorer is None:
            return docs.withColumn(name, F.lit(0.0))
        scored = self.scorer.transform(_features(docs))
        p = F.when(F.size("__shapes") > 0, vector_to_array("__probability")[1]).otherwise(0.0)
        return scored.withColumn(name, p).drop("__shapes", "__padded", "__hashed", "__features", "__raw", "__probability", "__said")


def _features(docs: DataFrame) -> DataFrame:
    # Words of no shape that every text gets leave a short text close to the average.
    padded = F.concat("__shapes", F.array_repeat(F.lit(""), LEAST_WORDS))
    hashed = HashingTF(numFeatures=HASHED_SHAPES, inputCol="__padded", outputCol="__hashed")
    shares = Normalizer(p=2.0, inputCol="__hashed", outputCol="__features")
    return shares.transform(hashed.transform(docs.withColumn("__shapes", shapes("text")).withColumn("__padded", padded)))


def fit(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit heuristics' accuracies on all of ``docs`` and the scorer on about ``training_documents``.

    Only ``text`` is used. The votes of all documents reach the driver as counts of patterns, of
    which there are at most 3 to the number of heuristics. Distinct texts are chosen for training by
    their hash, so copies of one text count once, and null texts never. If all are taken for good or all for bad, or there are none, there is
    nothing to learn, and every document scores alike.
    """
    voted, names = votes(docs.select("text"))
    rows = voted.groupBy(*names).count().collect()
    if not rows:
        return QualityModel({}, None)
    patterns, counts = np.array([r[:-1] for r in rows]), np.array([r[-1] for r in rows], float)
    posterior, right = estimate(patterns, counts)
    known = docs.sparkSession.createDataFrame(
        [(*map(int, p), float(q)) for p, q in zip(patterns, posterior, strict=True)], ", ".join(f"{n} int" for n in names) + ", good double"
    )
    distinct = docs.filter("text is not null").agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]
    accuracies = {n: (float(a), float(b)) for n, a, b in zip(names, *right, strict=True)}
    if not distinct:
        return QualityModel(accuracies, None)
    share = F.lit(min(1.0, training_documents / distinct))
    chosen = F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    sample = voted.filter(chosen).dropDuplicates(["text"])
    labelled = (
        sample.join(F.broadcast(known), names)  # one row for each pattern
        .withColumn("__label", (F.col("good") > 0.5).cast("double")).withColumn("__weight", F.abs(2 * F.col("good") - 1))
    )
    scorer = LogisticRegression(
        featuresCol="__features", labelCol="__label", weightCol="__weight", rawPredictionCol="__raw",
        probabilityCol="__probability", predictionCol="__said", maxIter=40, regParam=1e-4, aggregationDepth=2,
    )
    return QualityModel(accuracies, scorer.fit(_features(labelled).select("__features", "__label", "__weight")))
