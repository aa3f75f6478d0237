"""Reviewer verdicts: agreement, how they score the mapping, and learned classifiers.

Verdicts are labels, not truth: a pair's label is the majority of its
'match' and 'no_match' verdicts ('unsure' ignored, ties unlabelled).  Both
classifiers train with Spark ML (JVM-side) on features built with DataFrame
expressions; hold-out rows are never used for training.  Pair matching uses
a random forest over page and register features; industry uses TF-IDF
weighted page words with multinomial naive Bayes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.functions.columns import abn_digits, abn_without_spaces, url_host
from sitereg.functions.names import name_words, norm_name
from sitereg.functions.pages import page_fields, page_words
from sitereg.plans.crawl import latest_capture, strip_unicode
from sitereg.plans.links import ABN_MENTION
from sitereg.plans.mapping import MATCH_SCORE, mapping_inputs
from sitereg.plans.registry import newest_extract
from sitereg.plans.sites import accepted_sites_from_tables
from sitereg.sources.tables import read_table

HOLDOUT_MOD = 5
VERDICTS = ("match", "no_match")


def decided_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a match/no_match verdict, keyed by (url, abn digits)."""
    return (reviews.where(F.col("verdict").isin(*VERDICTS))
            .withColumn("abn_key", abn_without_spaces("abn")))


def pair_labels(reviews: DataFrame) -> DataFrame:
    """Every reviewed pair with its majority label (null when tied or undecided) and first review id."""
    pairs = reviews.select("url", abn_without_spaces("abn").alias("abn"), "review_id", "verdict")
    return pairs.groupBy("url", "abn").agg(
        F.count(F.when(F.col("verdict") == "match", F.lit(1))).alias("_m"),
        F.count(F.when(F.col("verdict") == "no_match", F.lit(1))).alias("_n"),
        F.min("review_id").alias("first_review_id"),
    ).select("url", "abn", "first_review_id",
             F.when(F.col("_m") > F.col("_n"), F.lit("match"))
             .when(F.col("_n") > F.col("_m"), F.lit("no_match")).alias("label"))


def reviewer_agreement(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, reviews on shared pairs, and how many agree with every other review."""
    decided = decided_reviews(reviews)
    per_pair = decided.groupBy("url", "abn_key").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.count(F.when(F.col("verdict") == "match", F.lit(1))).alias("_cm"))
    joined = decided.join(per_pair, (decided.url == per_pair.url)
                          & decided.abn_key.eqNullSafe(per_pair.abn_key)).drop(per_pair.url, per_pair.abn_key)
    shared = F.col("_cnt") >= 2
    agrees = shared & (((F.col("verdict") == "match") & (F.col("_cm") == F.col("_cnt")))
                       | ((F.col("verdict") == "no_match") & (F.col("_cm") == 0)))
    out = joined.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(shared, F.lit(1))).alias("n_shared"),
        F.count(F.when(agrees, F.lit(1))).alias("n_agree"))
    return out.withColumn("agreement", F.when(F.col("n_shared") > 0,
                                              F.col("n_agree") / F.col("n_shared")).cast("double"))


def review_confusion(reviews: DataFrame, mapping: DataFrame, sites: DataFrame) -> DataFrame:
    """(mapped, verdict) counts of labelled pairs: does the name mapping agree with reviewers?"""
    labelled = pair_labels(reviews).where(F.col("label").isNotNull())
    links = (mapping.where(F.col("confidence_score") == MATCH_SCORE)
             .join(sites.select("website_id", "url"), "website_id")
             .select("url", abn_without_spaces("abn").alias("abn")).where(F.col("abn").isNotNull())
             .distinct().withColumn("mapped", F.lit(True)))
    return (labelled.join(links, ["url", "abn"], "left")
            .select(F.coalesce("mapped", F.lit(False)).alias("mapped"), F.col("label").alias("verdict"))
            .groupBy("mapped", "verdict").agg(F.count(F.lit(1)).alias("n_pairs")))


def _word_jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def match_features(pairs: DataFrame, records: DataFrame, crawl_runs: DataFrame, extract: DataFrame) -> DataFrame:
    """Numeric features of (url, abn) pairs from the url's latest page and the abn's register rows."""
    latest = latest_capture(records, crawl_runs).select("url", "record_id")
    page = (pairs.select("url").distinct().join(latest, "url")
            .join(records.select("record_id", "payload"), "record_id")
            .select("url", page_fields(F.col("payload"), find=ABN_MENTION).alias("p"))
            .select("url", F.col("p.title").alias("title"),
                    F.transform(F.coalesce(F.col("p.mentions"), F.array().cast("array<string>")),
                                lambda m: F.replace(m, F.lit(" "), F.lit(""))).alias("page_abns")))
    newest = extract.where(F.col("source_file") == F.lit(newest_extract(extract))) \
        .withColumn("abn", abn_digits("abn")).where(F.col("abn").isNotNull())
    rank = F.when(F.col("current_name_ind") == "Y", F.lit(0)).otherwise(F.lit(1))
    company = newest.groupBy("abn").agg(
        F.min(F.struct(rank.alias("r"), "src_row", "company_name", "status")).alias("_c")) \
        .select("abn", F.col("_c.company_name").alias("reg_name"), F.col("_c.status").alias("reg_status"))
    host = url_host("url")
    df = (pairs.join(page, "url", "left").join(company, "abn", "left")
          .withColumn("host", host))
    title_words = name_words(norm_name("title"))
    reg_words = name_words(norm_name("reg_name"))
    host_text = F.regexp_replace(F.coalesce(F.col("host"), F.lit("")), r"[^a-z0-9]", "")
    reg_core = F.filter(reg_words, lambda w: ~w.isin("PTY", "LTD", "LIMITED", "THE", "&", "AND", "PTY.", "LTD."))
    host_hits = F.size(F.filter(reg_core, lambda w: F.instr(host_text, F.lower(F.regexp_replace(w, r"[^A-Za-z0-9]", ""))) > 0))
    features = df.select(
        "url", "abn",
        F.coalesce(F.array_contains("page_abns", F.col("abn")), F.lit(False)).cast("double").alias("f_abn_on_page"),
        F.coalesce(F.size("page_abns") > 0, F.lit(False)).cast("double").alias("f_any_abn"),
        F.coalesce(norm_name("title") == norm_name("reg_name"), F.lit(False)).cast("double").alias("f_norm_eq"),
        F.coalesce(_word_jaccard(title_words, reg_words), F.lit(0.0)).cast("double").alias("f_title_jaccard"),
        F.coalesce(F.when(F.size(reg_core) > 0, host_hits / F.size(reg_core)), F.lit(0.0)).cast("double")
        .alias("f_host_words"),
        F.col("reg_name").isNotNull().cast("double").alias("f_registered"),
        F.coalesce(F.when(F.size(reg_core) > 0,
                          F.size(F.array_intersect(reg_core, title_words)) / F.size(reg_core)), F.lit(0.0))
        .cast("double").alias("f_title_cover"),
    )
    return features


MATCH_FEATURES = ("f_abn_on_page", "f_any_abn", "f_norm_eq", "f_title_jaccard", "f_host_words",
                  "f_registered", "f_title_cover")


def match_classifier(reviews: DataFrame, records: DataFrame, crawl_runs: DataFrame,
                     extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train on labelled non-hold-out pairs; return (scores of every pair, hold-out scores with labels)."""
    labels = pair_labels(reviews)
    feats = match_features(labels.select("url", "abn"), records, crawl_runs, extract)
    data = feats.join(labels, ["url", "abn"]).withColumn(
        "y", F.when(F.col("label") == "match", 1.0).when(F.col("label") == "no_match", 0.0))
    holdout = F.col("first_review_id") % HOLDOUT_MOD == 0
    train = data.where(F.col("y").isNotNull() & ~holdout)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(MATCH_FEATURES), outputCol="features"),
        # trees capture interactions such as "listing host, but the page prints this ABN"
        RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=100, maxDepth=5, seed=17),
    ]).fit(train)
    scored = model.transform(data).withColumn("match_probability", vector_to_array("probability")[1])
    held = scored.where(F.col("y").isNotNull() & holdout)
    return scored.select("url", "abn", "match_probability"), held


def holdout_auc(held: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="match_probability", labelCol="y",
                                         metricName="areaUnderROC").evaluate(held)


def industry_classifier(sites: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learn industry from page words; return (predictions for unlabelled sites, hold-out predictions)."""
    pages = (sites.join(records.select("archive", "record_no", "payload"), ["archive", "record_no"])
             .select("website_id", "url", "company_name", "industry", page_words(F.col("payload")).words.alias("words")))
    title_words = F.split(F.lower(F.coalesce("company_name", F.lit(""))), r"\s+")
    data = pages.select(
        "website_id", "url",
        F.when(F.col("industry").isNotNull(), strip_unicode("industry")).alias("label"),
        F.filter(F.concat(title_words, F.coalesce("words", F.array().cast("array<string>"))),
                 lambda w: w != "").alias("tokens"))
    holdout = F.col("website_id") % HOLDOUT_MOD == 0
    labelled = data.where(F.col("label").isNotNull())
    train = labelled.where(~holdout)
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip").fit(train)
    model = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=1.0),
    ]).fit(indexer.transform(train))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_industry", labels=indexer.labels)

    def predict(df: DataFrame) -> DataFrame:
        out = to_label.transform(model.transform(df))
        return out.withColumn("probability", F.array_max(vector_to_array("probability")).cast("double"))

    unlabelled = predict(data.where(F.col("label").isNull())).select(
        "website_id", "url", "predicted_industry", "probability")
    held = predict(labelled.where(holdout)).select("website_id", "label", "predicted_industry")
    return unlabelled, held


# ---------------------------------------------------------------- jobs


def reviewer_agreement_job(spark: SparkSession, base: str) -> DataFrame:
    """How often each reviewer agrees with the other reviews of the same pairs."""
    return reviewer_agreement(read_table(spark, base, "match_reviews"))


def mapping_review_confusion_job(spark: SparkSession, base: str) -> DataFrame:
    """How often reviewers confirm or refute the name mapping's links."""
    sites, _, mapping = mapping_inputs(spark, base)
    return review_confusion(read_table(spark, base, "match_reviews"), mapping, sites)


def match_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    """A learned match probability for every reviewed site and company pair."""
    scores, _ = match_classifier(read_table(spark, base, "match_reviews"), read_table(spark, base, "warc_records"),
                                 read_table(spark, base, "crawl_runs"), read_table(spark, base, "registry_extract"))
    return scores


def industry_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    """A predicted industry, with its probability, for sites that declare none."""
    predictions, _ = industry_classifier(accepted_sites_from_tables(spark, base),
                                         read_table(spark, base, "warc_records"))
    return predictions
