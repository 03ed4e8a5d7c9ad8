"""Weighted voting classifier over feature groupings (contexts), ranging from specific to general."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, all_of, as_column
from skytally.operators.joins import join_lookup
from skytally.operators.ranking import most_frequent

# Maps each context name to the features to group by. An empty list puts all rows in one group.
Contexts = Mapping[str, Sequence[ColumnOrName]]


def explode_contexts(
    df: DataFrame, contexts: Contexts, *columns: ColumnOrName
) -> DataFrame:
    """Explode each row into one row per context whose features are all non-null, keeping ``columns``.

    ``context`` is the context's index in the mapping, and ``group`` is a hash of its name and feature values.
    """

    def build_membership(index: int, name: str) -> Column:
        has_all_features = all_of(
            as_column(feature).isNotNull() for feature in contexts[name]
        )
        group_key = F.when(has_all_features, F.xxhash64(F.lit(name), *contexts[name]))
        return F.struct(F.lit(index).alias("context"), group_key.alias("group"))

    memberships = F.array(
        *(build_membership(index, name) for index, name in enumerate(contexts))
    )
    return df.select(*columns, F.inline(memberships)).filter(F.col("group").isNotNull())


def fit_vote_classifier(
    train_df: DataFrame, contexts: Contexts, label_col: str
) -> DataFrame:
    """Build a lookup table of each group's most frequent label (``vote``) and its weight (``strength``).

    The weight is the negative log of the vote's error rate, smoothed by adding one error so that small groups
    are not overconfident. Unlike a model with per-class weights, this stays cheap with thousands of labels.
    """
    error_count = F.sum("count") - F.max("count")
    total = F.sum("count")
    return (
        explode_contexts(
            train_df.filter(F.col(label_col).isNotNull()), contexts, label_col
        )
        .groupBy("group", label_col)
        .count()
        .groupBy("group")
        .agg(
            most_frequent(label_col, "count").alias("vote"),
            F.log((total + 1) / (error_count + 1)).alias("strength"),
        )
    )


def predict_by_vote(
    df: DataFrame, votes: DataFrame, contexts: Contexts, baseline: Sequence[str]
) -> DataFrame:
    """Return a ``prediction`` per ``flight_id``: the label with the highest total strength across its groups.

    ``baseline`` lists context names in priority order. The ``baseline`` column holds their first available vote.
    """
    flight_votes = join_lookup(
        explode_contexts(df, contexts, "flight_id"), votes, ["group"]
    )
    baseline_indices = F.lit([list(contexts).index(name) for name in baseline])
    precedence = F.nullif(
        F.array_position(baseline_indices, F.col("context")), F.lit(0)
    )
    # Sum as decimals so that ties do not depend on floating-point summation order.
    vote_totals = flight_votes.groupBy("flight_id", "vote").agg(
        F.sum(F.col("strength").cast("decimal(8, 5)")).alias("strength"),
        F.min(precedence).alias("precedence"),
    )
    return vote_totals.groupBy("flight_id").agg(
        most_frequent("vote", "strength").alias("prediction"),
        F.min_by("vote", "precedence").alias("baseline"),
    )
