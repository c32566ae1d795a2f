"""Toxicity scores from gradient-boosted trees over dense features.

Labelled texts give a lexicon: words that occur in toxic texts far more often
than in others. Every text is described by a few dense figures (lexicon
densities, nearness of lexicon words to a second-person pronoun, capitals,
punctuation, obfuscation), boosted trees score them, and isotonic regression on
texts that the trees have not seen turns scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from wirewatch.llm.texts import fold_table, text_slices
from wirewatch.session import store_table

MAX_LABELLED = 20_000  # labelled texts used for training, chosen by a hash of their id
MAX_LEXICON = 5_000  # words, most telling first
MIN_TOXIC_TEXTS = 5  # that a lexicon word occurs in; rarer words are toxic by chance
MIN_WEIGHT = 2.0  # log ratio of its rates in toxic and other texts
THRESHOLD = 0.7

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine deinen deiner ihr euch euer eure "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro"
).split()

_LETTER, _CAPITAL, _DIGIT, _SPACE, _SHOUT, _SYMBOL, _POINT = range(7)


@dataclass
class ToxicityModel:
    lexicon: dict[bytes, tuple[int, int]]  # word: toxic and other texts that have it
    texts: tuple[int, int]  # toxic and other labelled texts
    trees: GBTClassificationModel | None  # None: the labels had one class only
    steps: list[tuple[float, float]]  # calibration: raw score, probability


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _LETTER, np.uint8)
    for code in range(128):
        c = chr(code)
        kinds[code] = _CAPITAL if c.isupper() else _LETTER if c.isalpha() else _DIGIT if c.isdigit() else _SPACE if c.isspace() else _SHOUT if c in "!?" else _SYMBOL if c in "@$*#%&+_^~" else _POINT
    return kinds


def text_features(lexicon: dict[bytes, tuple[int, int]], texts: tuple[int, int]):
    """Column function of (text, label): dense features of a text.

    The label is NULL for texts to be scored. For a training text it takes the
    text's own part out of the lexicon's counts, so that the features look as
    they do for unseen texts."""

    def compute(text: pa.Array, label: pa.Array) -> pa.Array:
        fold, kinds = fold_table().tobytes(), _byte_kinds()
        marks: dict[bytes, object] = {w.encode(): True for w in SECOND_PERSON} | lexicon
        labels, out = label.to_pylist(), []
        for first, data, at in text_slices(text):
            kind = kinds[data]
            # A letter, then a digit or symbol, then a letter, as in "st*pid".
            letter = kind <= _CAPITAL
            hidden = np.zeros(len(kind) + 1, np.int64)
            if len(kind) > 2:
                hidden[2:-1] = np.cumsum(letter[:-2] & letter[2:] & ((kind[1:-1] == _DIGIT) | (kind[1:-1] == _SYMBOL)))
                hidden[-1] = hidden[-2]
            words_of = data.tobytes().translate(fold)
            for row in range(len(at) - 1):
                a, b = at[row], at[row + 1]
                words = words_of[a:b].split()
                own = labels[first + row]
                weights, places, persons = [], [], []
                found = list(map(marks.get, words))
                if any(found):
                    for i, mark in enumerate(found):
                        if mark is True:
                            persons.append(i)
                        elif mark:
                            toxic, other = mark
                            if own is not None:
                                toxic, other = toxic - own, other - (1 - own)
                            if toxic > 0:
                                weights.append(_weight(toxic, other, texts))
                                places.append(i)
                near = 0.0
                if places and persons:
                    after = np.searchsorted(persons, places)
                    around = np.pad(persons, 1, constant_values=-(1 << 30))
                    near = 1 / (1 + float(np.minimum(np.abs(around[after] - places), np.abs(around[after + 1] - places)).min()))
                n, size = max(1, len(words)), max(1, b - a)
                counts = np.bincount(kind[a:b], minlength=7)
                out.append([
                    sum(w > 0 for w in weights) / n, float(sum(weights)) / n, max(weights, default=0.0), float(min(len(weights), 20)),
                    float(sum(sorted(weights)[-3:])), near, counts[_CAPITAL] / max(1, counts[_LETTER] + counts[_CAPITAL]),
                    counts[_SHOUT] / size, (counts[_POINT] + counts[_SYMBOL]) / size,
                    float(hidden[b - 1] - hidden[a]) / n if b > a else 0.0, float(np.log1p(n)),
                ])
        return pa.array(out, pa.list_(pa.float64()))

    compute.__annotations__ = {"text": pa.Array, "label": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, ArrayType(DoubleType()))


def _weight(toxic: int, other: int, texts: tuple[int, int]) -> float:
    return float(np.log((toxic + 0.5) / (texts[0] + 1)) - np.log((other + 0.5) / (texts[1] + 1)))


def _lexicon(sample: DataFrame) -> dict[bytes, tuple[int, int]]:
    toxic, other = (F.sum(F.when(F.col("toxic") == v, 1).otherwise(0)) for v in (1, 0))
    totals = sample.agg(toxic, other).first()
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+")))
    counts = sample.select("toxic", word.alias("word")).where("word <> ''").groupBy("word").agg(toxic.alias("t"), other.alias("o"))
    weight = F.log((F.col("t") + 0.5) / (totals[0] + 1)) - F.log((F.col("o") + 0.5) / (totals[1] + 1))
    telling = counts.where((F.col("t") >= MIN_TOXIC_TEXTS) & (weight >= MIN_WEIGHT)).orderBy(weight.desc(), "word").limit(MAX_LEXICON)
    fold = fold_table()
    words = {}
    for r in telling.collect():  # at most MAX_LEXICON rows
        words[fold[np.frombuffer(r.word.encode(), np.uint8)].tobytes()] = (r.t, r.o)
    return words


def train_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit lexicon, trees and calibration on at most ``max_labelled`` labelled texts.

    ``labels`` has doc_id and toxic (0 or 1); rows with NULLs are ignored."""
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    sample = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = store_table(sample, "labelled-texts")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    texts = (sizes.get(1, 0), sizes.get(0, 0))
    if not all(texts):
        return ToxicityModel({}, texts, None, [])
    lexicon = _lexicon(sample)
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4))
    rows = sample.select(
        F.col("toxic").cast("double").alias("label"), (part == 0).alias("spare"),
        array_to_vector(text_features(lexicon, texts)("text", "toxic")).alias("features"),
    )
    rows = store_table(rows, "toxicity-features")
    fit = rows.where("not spare")
    if fit.select("label").distinct().count() < 2:
        fit = rows
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=10, seed=7).fit(fit.coalesce(4))
    spare = trees.transform(rows.where("spare")).select("label", vector_to_array("probability")[1].alias("features"))
    if spare.select("label").distinct().count() < 2:
        spare = trees.transform(rows).select("label", vector_to_array("probability")[1].alias("features"))
    steps = IsotonicRegression().fit(spare)
    return ToxicityModel(lexicon, texts, trees, list(zip(steps.boundaries.toArray().tolist(), steps.predictions.toArray().tolist())))


def _calibrated(raw: Column, steps: list[tuple[float, float]]) -> Column:
    """Linear interpolation between the calibration steps, with a trace of the raw score to order ties."""
    xs, ys = F.array(*[F.lit(x) for x, _ in steps]), F.array(*[F.lit(y) for _, y in steps])
    at = F.size(F.filter(xs, lambda x: x <= raw))
    low, high = F.greatest(at, F.lit(1)), F.least(at + 1, F.lit(len(steps)))
    x0, x1, y0, y1 = (F.element_at(v, i) for v, i in ((xs, low), (xs, high), (ys, low), (ys, high)))
    share = F.when(x1 > x0, F.least(F.greatest((raw - x0) / (x1 - x0), F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    return 0.999 * (y0 + share * (y1 - y0)) + 0.001 * raw


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic. NULL and empty texts are scored like any other.

    With labels of one class only, the score is that class."""
    if model.trees is None:
        return documents.withColumn(name, F.lit(1.0 if model.texts[0] else 0.0))
    trees = model.trees.copy()
    trees.setFeaturesCol("_tox_features").setRawPredictionCol("_tox_raw").setProbabilityCol("_tox_probability").setPredictionCol("_tox_class")
    features = text_features(model.lexicon, model.texts)("text", F.lit(None).cast("int"))
    scored = trees.transform(documents.withColumn("_tox_features", array_to_vector(features)))
    scored = scored.withColumn("_tox_p", vector_to_array("_tox_probability")[1])
    kept = [F.col(c) for c in documents.columns if c != name]
    return scored.select(*kept, _calibrated(F.col("_tox_p"), model.steps).alias(name))


def score_documents(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every text, learning from the labels of rows that ``held_out`` (of doc_id) spares.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7)."""
    model = train_toxicity(documents, labels.where(~held_out))
    return with_toxicity(documents.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``."""
    scored = with_toxicity(documents, train_toxicity(documents, labels), "_toxicity")
    return scored.where(F.col("_toxicity") < threshold).select(*documents.columns)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all stored documents; a third of the ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet"), held_out)
