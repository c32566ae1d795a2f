"""Language detection graded on held-out labels (odd entry ids)."""

from pyspark.sql import functions as F

from wirewatch import jobs
from wirewatch.sources.tables import read_table


def test_language_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    det = jobs.detect_language(spark, base)
    lab = read_table(spark, base, "entry_langs").where(F.col("entry_id") % 2 == 1).withColumnRenamed("lang", "truth")
    ev = det.join(lab, "entry_id").toPandas()
    ok = ev.lang == ev.truth
    assert ok.mean() >= 0.95
    for lang, grp in ev.groupby("truth"):
        if len(grp) >= 50:
            assert (grp.lang == grp.truth).mean() >= 0.90, lang
    same_text = det.join(read_table(spark, base, "feed_entries"), "entry_id").groupBy("summary").agg(F.countDistinct("lang").alias("n"))
    assert same_text.where(F.col("n") > 1).count() == 0
