"""Entity type prediction from property names.

Type-based actions cannot match untyped entities. For each set of property names, the model counts
the training entities of each type that have exactly that set. It smooths these counts with one
extra vote, split among the types associated with the individual names. That vote breaks ties
and determines the prediction for sets not seen in training.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, expr, inline, isnull, when, xxhash64

from typeshift.operators.joins import lookup_join
from typeshift.runtime import materialize, union_all


def predict_types(
    entities: DataFrame,
    properties: DataFrame,
    held_out: Column,
    min_name_share: float = 0.05,
) -> DataFrame:
    """Return each entity's ``id``, ``type``, ``role``, ``predicted_type`` and ``confidence``.

    The role is ``untyped`` if the type is null, ``test`` if the entity is ``held_out``, and
    ``train`` otherwise. Entities with the same set of property names get the same prediction.

    A name votes for a type if at least ``min_name_share`` of the entities with that name have that
    type. Names shared by all types, such as an owner or a note, therefore get no vote. The
    threshold affects only these votes: every entity still gets a prediction.
    """
    property_names = materialize(
        properties.select("entity_id", "name").dropna().distinct(), "names"
    )
    # Identify each set by an order-independent hash to avoid collecting an entity's names.
    name_sets = (
        property_names.groupBy("entity_id")
        .agg(bit_xor(xxhash64("name")))
        .toDF("id", "name_set")
    )
    role = when(isnull("type"), "untyped").when(held_out, "test").otherwise("train")
    features = entities.select("id", "type", role.alias("role")).join(
        name_sets, "id", "left"
    )
    features = materialize(features.fillna(0, "name_set"), "name-sets")
    train_df = features.filter("role = 'train'")

    observations = train_df.selectExpr("name_set", "type", "1 AS seen")
    votes = _compute_name_votes(features, property_names, min_name_share)
    totals = (
        union_all([observations, votes])
        .groupBy("name_set", "type")
        .agg(expr("count(seen) AS n_seen"), expr("coalesce(sum(vote), 0) AS votes"))
    )
    model = (
        totals.groupBy("name_set")
        .agg(
            expr(
                "min_by(struct(type, n_seen, votes), struct(-n_seen, -votes, type)) AS best"
            ),
            expr("sum(n_seen) AS n_seen"),
            expr("sum(votes) AS votes"),
        )
        .selectExpr(
            "name_set",
            "best.type AS predicted_type",
            "(best.n_seen + best.votes / greatest(votes, 1)) / (n_seen + 1) AS confidence",
        )
    )
    predictions = lookup_join(
        features, materialize(model, "type-model"), "name_set"
    ).drop("name_set")
    return _fill_with_most_common_type(predictions, train_df)


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of test entities and the prediction accuracy on them."""
    return predictions.filter("role = 'test'").selectExpr(
        "count(*) AS n_test", "avg(int(predicted_type <=> type)) AS accuracy"
    )


def _compute_name_votes(
    features: DataFrame, property_names: DataFrame, min_share: float
) -> DataFrame:
    """Compute the votes of each set's names, as integers so that their sum is deterministic."""
    labels = features.filter("role = 'train'").selectExpr("id AS entity_id", "type")
    labelled_names = lookup_join(
        property_names, labels, "entity_id", row_id="name", how="inner"
    )
    pair_counts = labelled_names.groupBy("name", "type").count()
    # The threshold bounds collect_list to at most 1 / min_share types per name.
    votes_by_name = materialize(
        pair_counts.join(
            pair_counts.groupBy("name").agg(expr("sum(count) AS n_named")), "name"
        )
        .withColumn("share", expr("count / (n_named + 1)"))
        .filter(f"share >= {min_share}")
        .groupBy("name")
        .agg(
            expr(
                "collect_list(struct(type, bigint(1e6 * share * share) AS vote)) AS votes"
            )
        ),
        "name-votes",
    )
    representatives = features.groupBy("name_set").agg(expr("min(id) AS entity_id"))
    names_by_set = lookup_join(
        property_names, representatives, "entity_id", row_id="name", how="inner"
    )
    votes_by_set = lookup_join(
        names_by_set, votes_by_name, "name", row_id="name_set", how="inner"
    )
    return votes_by_set.select("name_set", inline("votes"))


def _fill_with_most_common_type(
    predictions: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Fill null predictions with the most common training type, using its share as confidence."""
    type_counts = train_df.groupBy("type").count()
    fallback_df = type_counts.selectExpr(
        "min_by(type, struct(-count, type)) AS predicted_type",
        "max(count) / sum(count) AS confidence",
    )
    fallback = fallback_df.first()
    return (
        predictions
        if fallback.predicted_type is None
        else predictions.fillna(fallback.asDict())
    )
