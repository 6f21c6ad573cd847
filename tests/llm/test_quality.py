import numpy as np

from quotaflow.llm.quality import fit, keep_good, quality_scores, score_column


def test_held_out_accuracy(spark, folders):
    scores = quality_scores(spark, folders["medium"])
    labels = spark.read.parquet(f"{folders['medium']}/labels.parquet").where("quality is not null")
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 40
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.9
    good = [r.predicted for r in rows if r.quality == 1]
    assert np.mean(good) >= 0.97


def test_odd_rows(spark, odd, no_rows):
    samples = spark.createDataFrame([("good words here", 1), ("bad !!! words ***", 0), (None, 1)] * 20,
                                    "text string, label int")
    weights = fit(samples)
    scores = [r.s for r in odd.select(score_column(weights, "text").alias("s")).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)
    assert keep_good(odd, weights).columns == odd.columns
    assert keep_good(no_rows, weights).count() == 0
    assert (fit(samples) == weights).all()
    assert not fit(samples.limit(0)).any()
