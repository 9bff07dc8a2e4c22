"""Suggested field edits for migrating a retired task type to its successor.

Suggestions use three sources of evidence: earlier mappings (chosen successors, renames and
defaults), tasks that already have the successor type (field values), and the plugin's
declarations (field names and kinds). Cases with insufficient evidence for an edit are flagged
for review instead. In particular, a field is not deleted if it could map to a missing field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    row_number,
    try_element_at,
)

from typeshift.operators.declarations import (
    EXPECTED_JSON_KIND,
    explode_declarations,
    get_declared_types,
)
from typeshift.operators.joins import lookup_join
from typeshift.plans.actions import Mapping
from typeshift.runtime import map_literal, materialize, union_all
from typeshift.suggest.evidence import (
    MappingHistory,
    profile_fields,
    field_values,
    build_mapping_history,
    compute_value_overlap,
)

# A field is common for a type if at least this fraction of its scripts contain it.
MIN_COMMON_FIELD_SHARE = 0.5
# Minimum scores, from 0 to 1, for suggesting a successor, a rename or a default.
MIN_SUCCESSOR_SCORE = 0.25
MIN_RENAME_SCORE = 0.35
MIN_DEFAULT_SHARE = 0.5

_TYPE_COLUMNS = ["old_type", "new_type"]
_FIELD_COLUMNS = ["field", "new_field"]
_DETAIL_COLUMNS = [
    "verb",
    *_FIELD_COLUMNS,
    "kind",
    "value",
    "n_scripts",
    "confidence",
    "evidence",
]
# Serialize an edit in the mapping file's JSON format. Null parameters are omitted.
_EDIT_JSON_SQL = """if(verb = 'review', NULL, to_json(struct(verb AS action, struct(
    field AS name,
    new_field AS newName,
    value,
    if(verb = 'updateKind', NULL, kind) AS valueDataType,
    if(verb = 'updateKind', 'string_value', NULL) AS oldKindType,
    if(verb = 'updateKind', kind, NULL) AS newKindType) AS properties))) AS edit"""


def suggest_edits(
    releases: DataFrame,
    archive_releases: DataFrame,
    plugin_types: DataFrame,
    earlier: Sequence[Mapping],
    pilots: DataFrame | None = None,
) -> DataFrame:
    """Return one row per suggested edit or review item for each undeclared script type.

    Edits are numbered in execution order. ``n_scripts`` counts the scripts that an edit would
    change, ``confidence`` is between 0 and 1, ``evidence`` names the source of the suggestion,
    and ``edit`` is its JSON, ready for the ``contentActions`` of a mapping file.
    ``pilots`` (id, content) are individual tasks that already run on the new plugins.

    A review item has the verb ``review``, a null ``edit``, and one of these reasons as evidence:

    - ``no_successor``: no declared type scores high enough. ``new_type`` is the closest, if any.
    - ``weak_rename``: ``field`` is an inconclusive match for ``new_field``.
    - ``no_default``: no default could be inferred for the required ``new_field``.
    - ``no_conversion``: no edit can convert ``field`` to the declared ``kind``.
    """
    history = build_mapping_history(releases.sparkSession, earlier)
    declared_types = get_declared_types(plugin_types, "task").select("type")
    value_counts = field_values(releases, archive_releases, pilots, declared_types)
    profiles = profile_fields(value_counts)
    comparison, unmatched_types = _compare_fields(profiles, plugin_types, history)

    extra_fields = comparison.filter("kind IS NULL")
    extra_fields = extra_fields.select(
        *_TYPE_COLUMNS, "field", "json_kind", "n_scripts", "fit"
    )
    missing_fields = comparison.filter(
        f"kind IS NOT NULL AND coalesce(share, 0) < {MIN_COMMON_FIELD_SHARE}"
    ).selectExpr(
        *_TYPE_COLUMNS,
        "new_field",
        "kind",
        "fitting_kind",
        "required",
        "n_of_type - coalesce(n_scripts, 0) AS n_lacking",
    )
    pairs = materialize(
        _score_rename_candidates(
            extra_fields, missing_fields, value_counts, profiles, history
        ),
        "field-pairs",
    )
    renames = _match_one_to_one(pairs.filter(f"confidence >= {MIN_RENAME_SCORE}"))
    kind_mismatches = comparison.filter("json_kind <> fitting_kind").selectExpr(
        "*", "kind_share AS confidence", "'declaration' AS evidence"
    )
    defaults = _suggest_defaults(
        missing_fields.join(renames, [*_TYPE_COLUMNS, "new_field"], "left_anti"),
        profiles,
        history,
    )
    deletes = _suggest_deletes(extra_fields, pairs, renames, history)
    edits = union_all(
        [
            _suggest_conversions(union_all([renames, kind_mismatches])),
            defaults,
            deletes,
            unmatched_types,
        ]
    )
    verb_order_sql = "array('updateName', 'updateKind', 'create', 'delete', 'review')"
    sort_keys = expr(f"array_position({verb_order_sql}, verb)"), *_FIELD_COLUMNS
    edit_no = row_number().over(Window.partitionBy("old_type").orderBy(*sort_keys))
    return edits.select(
        *_TYPE_COLUMNS, edit_no.alias("edit_no"), *_DETAIL_COLUMNS, expr(_EDIT_JSON_SQL)
    )


def _compare_fields(
    profiles: DataFrame, plugin_types: DataFrame, history: MappingHistory
) -> tuple[DataFrame, DataFrame]:
    """Return each retired type's fields outer-joined to its successor's, and unmatched types."""
    declared_fields = explode_declarations(plugin_types, "task").select(
        expr("type AS new_type"),
        expr("name AS new_field"),
        expr("if(kind = 'date_value', 'string_value', kind) AS kind"),
        try_element_at(map_literal(EXPECTED_JSON_KIND, "string"), "kind").alias(
            "fitting_kind"
        ),
        "required",
    )
    declared_fields = declared_fields.filter(
        "fitting_kind IS NOT NULL AND new_field <> 'type'"
    )
    declared_types = get_declared_types(plugin_types, "task").select("type")
    retired_fields = profiles.join(
        declared_types, "type", "left_anti"
    ).withColumnRenamed("type", "old_type")
    prior_successors = history.successors.join(
        declared_types.toDF("new_type"), "new_type", "left_semi"
    )
    candidates = union_all(
        [
            prior_successors.withColumn("score", lit(2.0)),
            _score_successors(retired_fields, declared_fields, history),
        ]
    )
    best_matches = candidates.groupBy("old_type").agg(
        expr("min_by(new_type, struct(-score, new_type)) AS new_type"),
        expr("least(max(score), 1D) AS fit"),
    )
    type_counts = retired_fields.filter("field = 'type'").select(
        "old_type", "n_of_type"
    )
    successors = materialize(
        type_counts.join(best_matches, "old_type", "left").fillna(0, "fit"),
        "successors",
    )
    unmatched_types = successors.filter(f"fit < {MIN_SUCCESSOR_SCORE}").selectExpr(
        *_TYPE_COLUMNS,
        "n_of_type AS n_scripts",
        "fit AS confidence",
        *_review_columns("no_successor"),
    )
    successors = successors.filter(f"fit >= {MIN_SUCCESSOR_SCORE}")

    source_fields = retired_fields.filter("field <> 'type'").drop("n_of_type")
    source_fields = lookup_join(
        source_fields,
        successors.drop("n_of_type"),
        "old_type",
        row_id="field",
        how="inner",
    )
    target_fields = successors.drop("fit").join(declared_fields, "new_type")
    target_fields = target_fields.withColumn("field", col("new_field"))
    return (
        materialize(
            source_fields.join(target_fields, [*_TYPE_COLUMNS, "field"], "full"),
            "compared",
        ),
        unmatched_types,
    )


def _score_successors(
    retired_fields: DataFrame, declared_fields: DataFrame, history: MappingHistory
) -> DataFrame:
    """Score candidate successors, mainly by shared field names and partly by type name."""
    common_fields = retired_fields.filter(
        f"field <> 'type' AND share >= {MIN_COMMON_FIELD_SHARE}"
    )
    field_names = common_fields.join(history.renames, "field", "left").selectExpr(
        "old_type", "field", "explode(array(field, new_field)) AS new_field"
    )
    similarity_sql = _name_similarity_sql(
        "substring_index(old_type, '.', -1)", "substring_index(new_type, '.', -1)"
    )
    return (
        field_names.join(declared_fields, "new_field")
        .groupBy(*_TYPE_COLUMNS)
        .agg(expr("count(DISTINCT field) AS n_shared"))
        .join(
            common_fields.groupBy("old_type").agg(expr("count(*) AS n_usual")),
            "old_type",
        )
        .join(broadcast(declared_fields.groupBy("new_type").count()), "new_type")
        .selectExpr(
            *_TYPE_COLUMNS,
            f"0.7 * 2 * n_shared / (n_usual + count) + 0.3 * {similarity_sql} AS score",
        )
    )


def _score_rename_candidates(
    extra_fields: DataFrame,
    missing_fields: DataFrame,
    value_counts: DataFrame,
    profiles: DataFrame,
    history: MappingHistory,
) -> DataFrame:
    """Score each compatible pair of an undeclared field and a missing field as a possible rename.

    Renames from earlier mappings get full confidence. Other pairs are scored by value overlap,
    name similarity, matching kind, and whether the undeclared field is the only common field of
    that kind among the remaining candidates for the missing field.
    """
    is_convertible = "json_kind = fitting_kind OR (json_kind = 'string' AND fitting_kind <> 'object')"
    pairs = (
        extra_fields.join(missing_fields, _TYPE_COLUMNS)
        .filter(is_convertible)
        .join(history.renames, _FIELD_COLUMNS, "left")
    )
    has_prior_rename = (
        "bool_or(renamed_before) OVER (PARTITION BY old_type, field) AS explained"
    )
    is_plausible = f"json_kind = fitting_kind AND n_scripts >= {MIN_COMMON_FIELD_SHARE} * n_lacking"
    is_only_candidate = f"{is_plausible} AND count_if({is_plausible}) OVER (PARTITION BY old_type, new_field) = 1"
    candidates = materialize(
        pairs.selectExpr("*", has_prior_rename)
        .filter("renamed_before OR explained IS NULL")
        .selectExpr("*", f"{is_only_candidate} AS sole"),
        "field-pairs",
    )
    overlaps = compute_value_overlap(
        candidates.select(*_TYPE_COLUMNS, *_FIELD_COLUMNS), value_counts, profiles
    )
    score_sql = f"""0.4 * coalesce(overlap, 0) + 0.25 * {_name_similarity_sql("field", "new_field")}
                + if(json_kind = fitting_kind, 0.2, 0) + if(sole, 0.15, 0)"""
    evidence_sql = """CASE WHEN renamed_before THEN 'earlier_mapping'
                       WHEN overlap > 0 THEN 'migrated_tasks' ELSE 'declaration' END AS evidence"""
    return candidates.join(
        overlaps, [*_TYPE_COLUMNS, *_FIELD_COLUMNS], "left"
    ).selectExpr(
        "*",
        f"if(renamed_before, 1D, round({score_sql}, 6)) AS confidence",
        evidence_sql,
    )


def _match_one_to_one(pairs: DataFrame) -> DataFrame:
    for field_column in _FIELD_COLUMNS:
        pairs = pairs.withColumn("place", _rank_candidates(field_column)).filter(
            "place = 1"
        )
    return pairs


def _suggest_deletes(
    extra_fields: DataFrame,
    pairs: DataFrame,
    renames: DataFrame,
    history: MappingHistory,
) -> DataFrame:
    """Suggest deleting undeclared, unrenamed fields unless they could map to a still-missing field.

    A delete in an earlier mapping takes precedence, unless the missing field is required.
    """
    unresolved_matches = (
        pairs.join(renames, [*_TYPE_COLUMNS, "new_field"], "left_anti")
        .groupBy(*_TYPE_COLUMNS, "field")
        .agg(
            expr("max(struct(confidence, new_field, kind)) AS gap"),
            expr("bool_or(required) AS gap_required"),
        )
    )
    candidates = extra_fields.join(renames, [*_TYPE_COLUMNS, "field"], "left_anti")
    candidates = candidates.join(history.deletes, "field", "left")
    can_delete = "gap IS NULL OR (deleted_before IS TRUE AND gap_required IS NOT TRUE)"
    return candidates.join(
        unresolved_matches, [*_TYPE_COLUMNS, "field"], "left"
    ).selectExpr(
        *_TYPE_COLUMNS,
        "field",
        "n_scripts",
        f"{can_delete} AS safe",
        "if(safe, 'delete', 'review') AS verb",
        "if(safe, NULL, gap.new_field) AS new_field",
        "if(safe, NULL, gap.kind) AS kind",
        "if(safe, fit * if(deleted_before, 1, 0.5), gap.confidence) AS confidence",
        "if(safe, if(deleted_before, 'earlier_mapping', 'declaration'), 'weak_rename') AS evidence",
    )


def _review_columns(reason: str) -> tuple[str, str]:
    return "'review' AS verb", f"'{reason}' AS evidence"


def _rank_candidates(field_column: str) -> Column:
    window = Window.partitionBy("old_type", field_column)
    return row_number().over(
        window.orderBy(desc("confidence"), desc("n_scripts"), *_FIELD_COLUMNS)
    )


def _suggest_conversions(matched_fields: DataFrame) -> DataFrame:
    """Suggest edits that convert each field to its declared name and kind.

    A rename casts between scalar kinds, even if the name is unchanged. Converting to a list needs
    a separate edit afterwards. Objects and arrays cannot be converted and are flagged for review.
    """
    is_convertible = "json_kind NOT IN ('object', 'array') AND fitting_kind <> 'object'"
    unconvertible = matched_fields.filter(
        f"json_kind <> fitting_kind AND NOT ({is_convertible})"
    ).drop("evidence")
    unconvertible = unconvertible.selectExpr("*", *_review_columns("no_conversion"))
    matched_fields = matched_fields.filter(
        f"json_kind = fitting_kind OR ({is_convertible})"
    )
    needs_array_wrap = "fitting_kind = 'array' AND json_kind <> 'array'"
    renames = matched_fields.filter(
        f"field <> new_field OR NOT ({needs_array_wrap})"
    ).withColumns(
        {
            "verb": lit("updateName"),
            "kind": expr(f"if({needs_array_wrap}, 'string_value', kind)"),
        }
    )
    list_conversions = matched_fields.filter(needs_array_wrap).withColumns(
        {"verb": lit("updateKind"), "field": col("new_field")}
    )
    return union_all([renames, list_conversions.drop("new_field"), unconvertible])


def _suggest_defaults(
    missing_fields: DataFrame, profiles: DataFrame, history: MappingHistory
) -> DataFrame:
    """Suggest creating missing fields with an earlier default, or else with a dominant value."""
    target_profiles = profiles.withColumnsRenamed(
        {"type": "new_type", "field": "new_field"}
    )
    can_infer_default = f"""json_kind = fitting_kind AND (required OR share >= {MIN_COMMON_FIELD_SHARE})
                    AND top.count >= {MIN_DEFAULT_SHARE} * n_scripts"""
    unquoted_sql = "from_json(concat('[', top.value, ']'), 'array<string>')[0]"
    inferred_default_sql = f"if({can_infer_default}, if(json_kind = 'string', {unquoted_sql}, top.value), NULL)"
    evidence_sql = """CASE WHEN value IS NULL THEN 'no_default' WHEN earlier_value IS NULL
                       THEN 'migrated_tasks' ELSE 'earlier_mapping' END AS evidence"""
    return (
        missing_fields.join(target_profiles, ["new_type", "new_field"], "left")
        .join(history.defaults, ["new_field", "kind"], "left")
        .withColumn("value", expr(f"coalesce(earlier_value, {inferred_default_sql})"))
        .filter("value IS NOT NULL OR required")
        .selectExpr(
            *_TYPE_COLUMNS,
            "if(value IS NULL, 'review', 'create') AS verb",
            "if(value IS NULL, NULL, new_field) AS field",
            "if(value IS NULL, new_field, NULL) AS new_field",
            "kind",
            "value",
            "n_lacking AS n_scripts",
            "if(earlier_value IS NULL, coalesce(top.count / n_scripts, 0), 1D) AS confidence",
            evidence_sql,
        )
    )


def _name_similarity_sql(left: str, right: str) -> str:
    """Build SQL for the normalized Levenshtein similarity of two names, from 0 to 1."""
    max_length_sql = f"greatest(length({left}), length({right}), 1)"
    return f"(1 - levenshtein(lower({left}), lower({right})) / {max_length_sql})"
