"""Personal data in texts: exact patterns, and a learned choice among wider candidates.

Addresses, card and phone numbers that follow a strict form are always reported.
Wider generators also propose spans that merely look alike, such as a phone number
without its country code. Boosted trees judge these by their format and context. They
learn from the candidates that a strict pattern confirms, but see nothing of what made
it do so (check digits, the plus sign). Each generator has a threshold of its own, set
on candidates that the trees have not seen. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirewatch.session import store_table

# Strict forms. Matches are taken from the left and don't overlap within a kind. A
# look-behind lets a match start only where a run starts (or the last match ended),
# which changes no match and keeps long runs of one character linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Wider forms, whose matches are candidates only.
WIDE = {
    "contact": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[{]at[)\]}])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[{]dot[)\]}])\x20?[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9])[0-9]++(?:[\x20()./-]{1,2}[0-9]++)*+",
    "digits": r"(?<![0-9])[0-9]{9,}+",
}
KINDS = [*STRICT, *WIDE]
LEAST_DIGITS = 7  # of a numeric candidate
LEAST_IN_LEAF = 10  # candidates that a leaf of a tree holds
CUE_COUNT = 20  # candidates that a context word must precede
PRECISION = 0.95  # share of confirmed candidates above a generator's threshold
_CONTEXT = 24


def _matches(kind: int, text: Column, pattern: str) -> tuple[Column, Column]:
    """The matches of a pattern, and the texts before, between and after them."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"_hits{kind}"), F.split(text, pattern, -1).alias(f"_gaps{kind}")


def _found(kind: int) -> Column:
    hits, gaps = F.col(f"_hits{kind}"), F.col(f"_gaps{kind}")
    # arrays_zip evaluates each array once; the last gap has no match before its end.
    both = F.arrays_zip(hits.alias("hit"), gaps.alias("gap"))
    return F.transform(
        F.slice(both, 1, F.size(hits)),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("at"), F.length(m["gap"]).alias("gap"), m["hit"].alias("hit"),
            F.lower(F.right(m["gap"], F.lit(_CONTEXT))).alias("before"),
        ),
    )


def _passes_luhn(digits: Column) -> Column:
    """Whether a string of digits satisfies the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: (F.ascii(d) - 48) * (i % 2 + 1))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _holds() -> Column:
    """Whether a strict match satisfies the rest of its form; true for candidates that are long enough."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    n, kind = F.length(digits), lambda name: F.col("kind") == KINDS.index(name)
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
    return (
        F.when(kind("email"), True)
        .when(kind("ip"), F.col("hit").rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind("card"), n.between(14, 19) & _passes_luhn(digits))
        .when(kind("phone"), n.between(10, 15))
        .when(kind("contact"), True)
        .otherwise(n >= LEAST_DIGITS)
    )


def _candidates(documents: DataFrame) -> DataFrame:
    """One row per strict match and candidate with its place, and one without a kind for every text.

    ``_row`` numbers the texts. ``confirmed``: a candidate overlaps a strict match."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = [column for k, kind in enumerate(KINDS) for column in _matches(k, text, (STRICT | WIDE)[kind])]
    ids = documents.select("doc_id", F.monotonically_increasing_id().alias("_row"), *parts)
    empty = F.array(F.struct(F.lit(None).cast("int").alias("kind"), F.lit(0).alias("at"), F.lit(0).alias("gap"), F.lit("").alias("hit"), F.lit("").alias("before")))
    rows = ids.select("doc_id", "_row", F.inline(F.concat(empty, *[_found(k) for k in range(len(KINDS))])))
    # All windows and the sums below keep a text's matches together, so they share this exchange.
    rows = rows.repartition("_row").withColumn("size", F.length("hit"))
    so_far = Window.partitionBy("_row", "kind").orderBy("at")
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")).withColumn("start", F.col("end") - F.col("size"))
    placed = placed.where(F.col("kind").isNull() | _holds())
    strict = F.col("kind") < len(STRICT)
    before = Window.partitionBy("_row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("_row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    overlaps = (F.max(F.when(strict, F.col("end"))).over(before) > F.col("start")) | (F.min(F.when(strict, F.col("start"))).over(after) < F.col("end"))
    return placed.select("doc_id", "_row", "kind", "start", "end", "hit", "before", F.coalesce(overlaps, F.lit(False)).alias("confirmed"))


def _figures(cue: Column) -> Column:
    """Format and context of a candidate as numbers."""
    hit = F.col("hit")
    count = lambda pattern: F.regexp_count(hit, F.lit(pattern))
    before = F.regexp_replace("before", r"\+$", "")  # a plus sign would tell which candidates are confirmed
    groups = F.transform(F.regexp_extract_all(hit, F.lit("[0-9]+"), F.lit(0)), F.length)
    figures = [
        F.col("kind"), F.length(hit), count("[0-9]"), count("[A-Za-z]"), F.size(groups), F.array_max(groups), F.try_element_at(groups, F.lit(-1)),
        count(r"\x20"), count("[.]"), count("-"), count("[()]"), count("/"), F.size(F.array_distinct(F.split(hit, ""))),
        before.rlike(r"[\p{L}:]\x20?$").cast("int"), before.rlike(r"[\p{N}\p{Sc}]\x20?$").cast("int"), cue,
    ]
    return F.array(*[F.coalesce(f.cast("double"), F.lit(0.0)) for f in figures])


def _with_scores(found: DataFrame) -> DataFrame:
    """Add ``picked``: whether the trees select a candidate that no strict match overlaps.

    The trees learn from two thirds of all candidates; the others set the thresholds.
    Candidates with equal features are one row with their number as its weight."""
    spare = F.pmod(F.xxhash64("doc_id", "kind", "start"), F.lit(3)) == 0
    candidates = found.where(F.col("kind") >= len(STRICT)).withColumn("_spare", spare)
    word = F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1)
    cues = candidates.where("not _spare").groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("confirmed").cast("int")).alias("cue"))
    cues = store_table(cues.where(F.col("n") >= CUE_COUNT).select("word", "cue"), "cue-words")
    described = lambda rows: rows.join(cues, word == F.col("word"), "left").withColumn("_figures", _figures(F.coalesce("cue", F.lit(0.5)))).drop("word", "cue")

    alike = described(candidates).groupBy("kind", "_spare", "_figures", F.col("confirmed").cast("double").alias("_label")).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    training = store_table(alike.withColumn("_features", array_to_vector("_figures")).drop("_figures"), "candidate-features")
    classes = {r._label: r.n for r in training.where("not _spare").groupBy("_label").agg(F.sum("_n").alias("n")).collect()}
    if len(classes) < 2:
        return found.withColumn("picked", F.lit(False))
    learner = GBTClassifier(
        featuresCol="_features", labelCol="_label", weightCol="_n", maxIter=20, maxDepth=3, stepSize=0.3, seed=7,
        minWeightFractionPerNode=min(LEAST_IN_LEAF / sum(classes.values()), 0.49),
    )
    trees = learner.fit(training.where("not _spare"))
    trees.setProbabilityCol("_p").setRawPredictionCol("_raw").setPredictionCol("_class")
    score = F.floor(vector_to_array("_p")[1] * 1000)
    # At most 1,001 scores per generator.
    levels = trees.transform(training.where("_spare")).groupBy("kind", score.alias("score")).agg(F.sum("_n").alias("n"), F.sum(F.col("_label") * F.col("_n")).alias("right")).collect()
    threshold = F.lit(None).cast("long")
    for kind in range(len(STRICT), len(KINDS)):
        n = right = 0
        best = None
        for level in sorted((r for r in levels if r.kind == kind), key=lambda r: -r.score):
            n, right = n + level.n, right + level.right
            if right >= PRECISION * n:
                best = level.score
        if best is not None:
            threshold = F.when(F.col("kind") == kind, F.lit(best)).otherwise(threshold)
    chosen = trees.transform(described(found).withColumn("_features", array_to_vector("_figures"))).withColumn("picked", F.coalesce(score >= threshold, F.lit(False)) & ~F.col("confirmed"))
    return chosen.select(*found.columns, "picked")


def personal_data(documents: DataFrame) -> DataFrame:
    """All personal data of every text: doc_id and spans, an array of (start, kind, end).

    Places are code points, the end exclusive; ``kind`` is an index into ``KINDS``.
    Spans are sorted by start, then kind, and may overlap. There is one row per document;
    a NULL or empty text has no spans, and rows that repeat a doc_id stay apart. The
    trees learn from the candidates of the table itself; without both confirmed and
    other ones among these, only strict matches are reported."""
    found = store_table(_candidates(documents), "personal-data")
    keep = (F.col("kind") < len(STRICT)) | F.col("picked")
    spans = F.array_sort(F.collect_list(F.when(keep, F.struct("start", "kind", "end"))))
    return _with_scores(found).groupBy("_row").agg(F.first("doc_id").alias("doc_id"), spans.alias("spans")).drop("_row")


def list_personal_data(documents: DataFrame) -> DataFrame:
    """Count and list the personal data of every text.

    Returns doc_id, a count per strict kind, base_sha256 (digest of the strict spans)
    and spans, each written kind:start:end and comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return personal_data(documents).select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(STRICT)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(STRICT))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of all stored documents."""
    return list_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
