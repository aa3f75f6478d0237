import os

from pyspark.sql import functions as F

from sitereg.plans import reviews, sites
from sitereg.sources.tables import read_table


def test_match_classifier_ranks_held_out_pairs(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    scores, held = reviews.match_classifier(read_table(spark, base, "match_reviews"),
                                            read_table(spark, base, "warc_records"),
                                            read_table(spark, base, "crawl_runs"),
                                            read_table(spark, base, "registry_extract"))
    assert reviews.holdout_auc(held) >= 0.8
    pairs = reviews.pair_labels(read_table(spark, base, "match_reviews")).count()
    assert scores.count() == pairs
    assert scores.where((F.col("match_probability") < 0) | (F.col("match_probability") > 1)).count() == 0


def test_industry_classifier_holds_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    accepted = sites.accepted_sites_from_tables(spark, base)
    predictions, held = reviews.industry_classifier(accepted, read_table(spark, base, "warc_records"))
    accuracy = held.agg(F.avg((F.col("label") == F.col("predicted_industry")).cast("double"))).first()[0]
    assert accuracy >= 0.8
    unlabelled = accepted.where(F.col("industry").isNull()).count()
    assert predictions.count() == unlabelled
