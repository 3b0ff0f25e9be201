"""Metrics for how well scores and individual features separate defaults from non-defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    least,
    lit,
    log,
    sqrt,
    var_pop,
    when,
)

from creditlake.functions.columns import ColumnOrName, column, quoted
from creditlake.functions.frames import (
    explode_rows,
    create_literal_df,
    union_all,
    with_null_row,
)
from creditlake.functions.numbers import safe_divide, snap_to_zero, sum_or_zero
from creditlake.operators.grouping import explode_segments
from creditlake.operators.joins import lookup
from creditlake.operators.ordering import with_running_total
from creditlake.storage import checkpoint_dataframe


@dataclass(frozen=True)
class Cutoff:
    """Classification cutoff that flags rows whose score is at `threshold` or riskier."""

    threshold: float
    higher_is_riskier: bool = True


def evaluate(
    df: DataFrame, label_col: ColumnOrName, cutoffs: Mapping[str, Cutoff]
) -> DataFrame:
    """Compute the exact AUC and confusion matrix for each score column, ignoring null scores.

    `label_col` is 1 for a positive and 0 for a negative. The AUC is the fraction of concordant
    positive-negative pairs, with ties counting as half. Pairs are never materialised: rows are counted per
    distinct score, and each score's positives are weighted by the number of lower-risk negatives.
    """

    def build_score_fields(name: str, cutoff: Cutoff) -> dict:
        sign = 1 if cutoff.higher_is_riskier else -1
        risk = column(name).cast("double") * sign
        return {
            "score_name": lit(name),
            "risk": risk,
            "flagged": risk >= cutoff.threshold * sign,
        }

    labelled_df = df.filter(column(label_col).isin(0, 1)).select(
        column(label_col).alias("label"),
        explode_rows(
            build_score_fields(name, cutoff) for name, cutoff in cutoffs.items()
        ),
    )
    score_names_df = create_literal_df(
        df.sparkSession, [(name,) for name in cutoffs], score_name="string"
    )
    histogram_df = (
        union_all([labelled_df.filter(col("risk").isNotNull()), score_names_df])
        .groupBy("score_name", "risk", "flagged")
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
        )
    )
    positives = col("positives")
    negatives = col("negatives")
    is_flagged = col("flagged")
    concordant_pairs = F.sum(positives * (col("before") + negatives / 2))
    return (
        with_running_total(histogram_df, ["score_name"], ["risk"], negatives)
        .groupBy("score_name")
        .agg(
            safe_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
            sum_or_zero(when(is_flagged, positives)).alias("true_positives"),
            sum_or_zero(when(is_flagged, negatives)).alias("false_positives"),
            sum_or_zero(when(~is_flagged, positives)).alias("false_negatives"),
            sum_or_zero(when(~is_flagged, negatives)).alias("true_negatives"),
        )
    )


def default_associations(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each numeric column's mean for defaults and non-defaults, and its correlation with the 0/1 label.

    With a binary label, Pearson's correlation can be derived from each class's count, mean and variance,
    so only per-class summary statistics are aggregated from the input values.
    """
    target, value = col("_target"), col("value")
    numeric_df = df.filter(column(label_col).isin(0, 1)).selectExpr(
        f"{quoted(label_col)} AS _target",
        *(f"CAST({name} AS double) AS {name}" for name in map(quoted, feature_cols)),
    )
    aggregations = {
        "n": F.count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    class_stats_df = (
        with_null_row(numeric_df)
        .unpivot(["_target"], None, "column_name", "value")
        .groupBy("column_name", target)
        .agg(*(agg_func(value).alias(name) for name, agg_func in aggregations.items()))
    )

    def get_class_stat(label: int, stat_name: str) -> Column:
        return F.max(when(target == label, col(stat_name)))

    value_count = F.sum("n")
    label_stddev = sqrt(
        safe_divide(get_class_stat(1, "n"), value_count)
        * safe_divide(get_class_stat(0, "n"), value_count)
    )
    scaled_mean_diff = (
        get_class_stat(1, "mean") - get_class_stat(0, "mean")
    ) * label_stddev
    stddev = sqrt(
        scaled_mean_diff * scaled_mean_diff
        + safe_divide(F.sum(col("n") * col("variance")), value_count)
    )
    correlation = when(
        F.min("low") < F.max("high"), safe_divide(scaled_mean_diff, stddev)
    )
    return class_stats_df.groupBy("column_name").agg(
        value_count.alias("value_count"),
        get_class_stat(1, "mean").alias("mean_default"),
        get_class_stat(0, "mean").alias("mean_no_default"),
        snap_to_zero(correlation, 1e-9).alias("target_correlation"),
    )


def information_values(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute the default rate, weight of evidence (WoE) and information value per category, including null.

    WoE is the log of a category's share of good rows divided by its share of bad rows. Additive smoothing gives each
    category a pseudocount of 0.5 for the minority class and a proportional one for the majority class, so the shares
    still sum to 1 and rare categories shrink towards the average risk without overshooting it.
    `column_information_value` is the sum over a column's categories, and `column_rank` ranks the columns by it.
    WoE, information values and ranks are null unless both classes are present.
    """
    labelled_df = df.filter(column(label_col).isin(0, 1)).withColumn(
        "_target", column(label_col)
    )
    counts_df = checkpoint_dataframe(
        explode_segments(
            labelled_df, {name: name for name in feature_cols}, keep=["_target"]
        )
        .groupBy(col("segment_by").alias("column_name"), col("segment").alias("value"))
        .agg(
            F.count("*").alias("row_count"),
            count_if(col("_target") == 1).alias("defaults"),
        )
    )
    good_count = col("row_count") - col("defaults")
    bad_count = col("defaults")
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum(good_count).alias("all_good"),
        F.sum(bad_count).alias("all_bad"),
        F.count("*").alias("values"),
    )
    smoothing = safe_divide(lit(0.5), least("all_good", "all_bad"))
    good_share, bad_share = (
        (safe_divide(count, total_col) + smoothing) / (1 + col("values") * smoothing)
        for count, total_col in ((good_count, "all_good"), (bad_count, "all_bad"))
    )
    woe_df = lookup(counts_df, totals_df, ["column_name"]).select(
        *counts_df.columns,
        safe_divide(bad_count, "row_count").alias("default_rate"),
        log(good_share / bad_share).alias("weight_of_evidence"),
        ((good_share - bad_share) * log(good_share / bad_share)).alias(
            "information_value"
        ),
    )
    # The unpartitioned window has only one row per column. Round so floating-point error does not break ties.
    rank = F.rank().over(Window.orderBy(F.round("column_information_value", 12).desc()))
    column_iv_df = woe_df.groupBy("column_name").agg(
        F.sum("information_value").alias("column_information_value")
    )
    ranked_df = column_iv_df.withColumn(
        "column_rank", when(col("column_information_value").isNotNull(), rank)
    )
    return woe_df.join(broadcast(ranked_df), "column_name")
