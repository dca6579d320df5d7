"""Runnable jobs: each takes a session and the folder holding the tables
(``offline_log``, ``online_log``, ``test_log``, ``split_plan`` as Parquet)
and returns a lazy DataFrame with the job's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcraft.operators import (
    coupon,
    histories,
    merchant,
    one_hot,
    point_in_time,
    quality,
    recency,
    similar_shops,
    sketches,
    terms_history,
    user_merchant,
    user_offline,
    user_online,
    windows,
)
from couponcraft.operators.receipt_groups import window_groups
from couponcraft.plans import assemble, drift, feature_sets, metrics, model, outputs, walk_forward
from couponcraft.runtime import cut_lineage, scratch_path
from couponcraft.sources import sinks
from couponcraft.sources.logs import Tables, load_tables


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return windows.feature_rows(t.offline, t.plan)


def _receipt_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counted feature windows, stored so that every grain reads it instead of the log."""
    t = load_tables(spark, data_dir)
    return cut_lineage(window_groups(t.offline, t.plan))


def _online(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return user_online.online_counters(t.online, t.plan)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return load_tables(spark, data_dir)


# Cleaning and data quality ------------------------------------------------

def clean_offline_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_offline_log(_tables(spark, data_dir).offline)


def clean_online_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_online_log(_tables(spark, data_dir).online)


def clean_test_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_test_log(_tables(spark, data_dir).test)


def offline_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.offline_quality_report(_tables(spark, data_dir).offline)


def test_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.test_coverage(t.offline, t.online, t.test)


# Windows, labels, terms, calendar -----------------------------------------

def split_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return windows.split_window_sizes(t.offline, t.online, t.test, t.plan)


def label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return windows.label_rows(t.offline, t.test, t.plan)


def parse_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return coupon.parse_discount(t.offline, t.test)


def coupon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return coupon.coupon_terms(t.offline, t.test)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return coupon.calendar_features(t.offline, t.test)


# Shopper offline features -------------------------------------------------

def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_offline.user_counts(_features(spark, data_dir))


def user_coupon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_offline.user_coupon_counts(_features(spark, data_dir))


def threshold_redeem_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_offline.threshold_redeem_rate(_features(spark, data_dir))


def user_threshold_redeem_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_offline.user_threshold_redeem_rate(_features(spark, data_dir))


def user_discount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_offline.user_discount_stats(_features(spark, data_dir))


def user_merchant_redeemed(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_offline.user_merchant_redeemed(_features(spark, data_dir))


def user_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_offline.user_distance_stats(_features(spark, data_dir))


def user_redeemed_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_offline.user_redeemed_merchants(_features(spark, data_dir))


def user_redeemed_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_offline.user_redeemed_coupons(_features(spark, data_dir))


def user_offline_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_offline.user_offline_features(_receipt_groups(spark, data_dir))


# Shopper online and cross-channel features --------------------------------

def online_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_online.online_counts(_online(spark, data_dir))


def online_click_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_online.online_click_ratios(_online(spark, data_dir))


def channel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_online.channel_shares(_features(spark, data_dir), _online(spark, data_dir))


def user_online_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_online.user_online_family(_features(spark, data_dir), _online(spark, data_dir))


# Shop features ------------------------------------------------------------

def merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.merchant_counts(_features(spark, data_dir))


def merchant_discount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.merchant_discount_stats(_features(spark, data_dir))


def merchant_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.merchant_pair_counts(_features(spark, data_dir))


def merchant_mean_redeemed(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.merchant_mean_redeemed(_features(spark, data_dir))


def merchant_coupon_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.merchant_coupon_ratio(_features(spark, data_dir))


def coupon_mean_redeemed(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.coupon_mean_redeemed(_features(spark, data_dir))


def redeemed_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.redeemed_merchants(_features(spark, data_dir))


def merchant_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.merchant_distance_stats(_features(spark, data_dir))


def merchant_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.merchant_features(_receipt_groups(spark, data_dir))


def merchant_redeem_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.merchant_redeem_delay(_features(spark, data_dir))


def coupon_redeem_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.coupon_redeem_delay(_features(spark, data_dir))


def merchant_top_coupon_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.merchant_top_coupon_user(_features(spark, data_dir))


def approx_merchant_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant.approx_merchant_discount_quantiles(_features(spark, data_dir))


def approx_merchant_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sketches.approx_merchant_distinct_users(t.offline, t.online)


# Shopper-shop features ----------------------------------------------------

def user_merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_merchant.user_merchant_counts(_features(spark, data_dir))


def user_merchant_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_merchant.user_merchant_shares(_features(spark, data_dir))


def user_merchant_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_merchant.user_merchant_family(_features(spark, data_dir))


# Coupon features ----------------------------------------------------------

def coupon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupon.coupon_counts(_features(spark, data_dir))


def coupon_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupon.coupon_family(_features(spark, data_dir))


# Recency features ---------------------------------------------------------

def receipt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.receipt_counts(_features(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.distinct_counts(_features(spark, data_dir))


def receipts_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.receipts_before_after(_features(spark, data_dir))


def first_last_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.first_last_receipt(_features(spark, data_dir))


def receipt_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.receipt_gaps(_features(spark, data_dir))


def user_receipt_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.user_receipt_gaps(_features(spark, data_dir))


def recency_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency.recency_family(_features(spark, data_dir))


def label_window_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency features over each split's label window (the rows to label,
    or the whole test log for scoring splits): the receipt context of the
    label rows themselves, which the feature window cannot see."""
    return recency.recency_family(assemble.label_window_history(_tables(spark, data_dir)))


# Whole feature tables -----------------------------------------------------

def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two labelled feature tables and one scoring table, keyed by split_id."""
    return assemble.feature_tables(_tables(spark, data_dir))


def training_union(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = model.of_label_source(_tables(spark, data_dir), "offline_log")
    return assemble.training_union(assemble.feature_tables(labelled), labelled.plan)


def feature_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every feature family and of the assembled table."""
    return assemble.table_shapes(_tables(spark, data_dir))


def coupon_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms of every coupon with the days on which they held."""
    t = load_tables(spark, data_dir)
    return terms_history.terms_history(t.offline, t.test)


def user_merchant_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shops where each shopper redeemed, as sparse vectors over the shops known from the first split."""
    sets = user_offline.user_redeemed_merchants(_features(spark, data_dir))
    first = sets.join(F.broadcast(sets.agg(F.min("split_id").alias("split_id"))), "split_id")
    return one_hot.one_hot(sets, ["split_id", "user_id"], "merchants", one_hot.learn_vocabulary(first, "merchants"))


def merchant_rolling_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return histories.merchant_rolling_history(t.offline, t.test)


def redemption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.redemption_curve(load_tables(spark, data_dir).offline)


def online_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return histories.online_to_store(t.offline, t.online)


def similar_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every shop, the ten shops whose buyers overlap most with its own."""
    return similar_shops.similar_merchants(load_tables(spark, data_dir).offline)


def point_in_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coupon receipt with the history known before its day, so that no outcome leaks in."""
    return point_in_time.point_in_time_table(_tables(spark, data_dir).offline)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What has shifted between the newest labelled rows and the rows to score."""
    return drift.feature_drift(_tables(spark, data_dir))


# Model, scores and metrics ------------------------------------------------

def exact_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the shopper's feature-window redemption rate per labelled split."""
    return metrics.redeem_rate_auc(_tables(spark, data_dir))


def cv_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-round cross-validated AUC of the boosted-tree model, best round flagged."""
    return model.trained_model(spark, _tables(spark, data_dir), data_dir).cv


def train_score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every distinct row to score, ordered by coupon then score.
    The training union, predictions, feature scores and model are written
    beside the saved model in the shared checkpoint folder."""
    return outputs.train_score_rank(spark, data_dir)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_summary(train_score_rank(spark, data_dir))


def score_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.min_max_scaled(train_score_rank(spark, data_dir))


def feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split count and gain share per feature of the trained model. The
    ``feature,score`` text table is written with the other training outputs
    beside the saved model."""
    t = _tables(spark, data_dir)
    trained = model.trained_model(spark, t, data_dir)
    outputs.write_training_outputs(spark, None, trained, f"{trained.home}/outputs")
    return model.feature_scores(trained.trees)


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model trained on split 1, round count and AUC measured on split 2."""
    return model.holdout_auc(_tables(spark, data_dir))


def coupon_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon, how well the model ranks its shoppers on held-out receipts."""
    return model.coupon_auc(_tables(spark, data_dir))


def walk_forward_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per past month, how well a model trained on what was known by then ranks that month's receipts."""
    return walk_forward.walk_forward_auc(_tables(spark, data_dir).offline)


def feature_set_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled feature tables, then train from them with each feature family left out in turn."""
    folder = scratch_path(spark, "feature-tables")
    labelled = model.of_label_source(_tables(spark, data_dir), "offline_log")
    sinks.write_table(assemble.feature_tables(labelled), folder, ["split_id"])
    return feature_sets.feature_set_auc(spark.read.parquet(folder))
