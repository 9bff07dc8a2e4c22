"""Hierarchy operators that traverse parent links to any depth and tolerate cycles."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from typeshift.operators.ids import assign_ids
from typeshift.operators.joins import can_broadcast, lookup_join, salted_join
from typeshift.runtime import materialize, union_all

# Hops per iteration when the pointers can be broadcast, since no shuffle is needed between hops.
BROADCAST_HOPS = 5
# Paths are built to roughly this depth before checking which of them lead to an anchor.
UNCHECKED_DEPTH = 32

_POINTER_COLUMNS = ("_status", "_anchor_id", "_distance", "_trail")


def with_nearest_matching_ancestor(
    entities: DataFrame, is_anchor: Column, anchor_path: Column | None = None
) -> DataFrame:
    """Find each entity's anchor: the nearest ancestor, including itself, matching ``is_anchor``.

    Adds ``_status``: ``found``, ``lost`` if the chain reaches a null or unknown parent first, or
    ``loop`` if it enters a cycle. Found rows also get ``_anchor_id``, ``_distance`` in hops, and
    ``_trail``: the anchor's ``anchor_path``, followed by "/" and each name down to the entity.

    Most entities are leaves, so only parents take part in the iteration. A final join propagates
    their results to their children.
    """
    path_segment = expr(
        "concat('/', name)" if anchor_path is not None else "string(NULL)"
    )
    is_root = isnull("parent_id")
    initial = entities.withColumns(
        {
            "_status": when(is_anchor, "found").when(is_root, "lost"),
            "_anchor_id": when(is_anchor, col("id")).otherwise(col("parent_id")),
            "_distance": when(is_anchor | is_root, 0).otherwise(1),
            "_trail": when(is_anchor, anchor_path).otherwise(path_segment),
        }
    )
    unresolved = initial.filter("_status IS NULL")
    parent_ids = unresolved.selectExpr("parent_id AS id").distinct()
    parents = initial.select("id", *_POINTER_COLUMNS).join(
        parent_ids, "id", "left_semi"
    )
    parents = (
        _resolve_pointers(parents)[0]
        if anchor_path is None
        else _resolve_pointers_with_paths(parents)
    )
    resolved = _extend_pointers(
        lookup_join(unresolved, _select_pointer_targets(parents), "_anchor_id")
    )
    masked_columns = {
        column: expr(f"if(_status = 'found', {column}, NULL)")
        for column in _POINTER_COLUMNS[1:]
    }
    combined = initial.filter("_status IS NOT NULL").unionByName(resolved)
    return combined.withColumns(masked_columns).fillna("loop", "_status")


def rebuild_paths(entities: DataFrame) -> DataFrame:
    """Recompute each entity's ``root_id``, ``depth`` and ``new_path`` from its parent links.

    ``status`` is ``rooted``, ``lost`` or ``loop``. ``stale`` flags a stored path that differs from
    the new one, and is null if a missing name or root prevents building a new path.
    """
    with_roots = with_nearest_matching_ancestor(
        entities, isnull("parent_id"), expr("concat('/', name)")
    )
    return with_roots.selectExpr(
        "id",
        "if(_status = 'found', 'rooted', _status) AS status",
        "_anchor_id AS root_id",
        "_distance AS depth",
        "_trail AS new_path",
        "if(_trail IS NULL, NULL, NOT (_trail <=> path)) AS stale",
    )


def select_subtrees(
    entities: DataFrame, type_name: str, root_path: Column | None = None
) -> DataFrame:
    """Return the entities of a type and all their descendants.

    The result includes the columns added by ``with_nearest_matching_ancestor``.
    """
    with_anchors = with_nearest_matching_ancestor(
        entities, col("type") == type_name, root_path
    )
    return materialize(with_anchors.filter("_status = 'found'"), "subtrees")


def delete_subtrees(
    entities: DataFrame, properties: DataFrame, subtrees: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both tables without the entities in ``subtrees`` and their properties."""
    return tuple(
        lookup_join(
            df, subtrees.select(col("id").alias(key)), key, how="left_anti", screen=True
        )
        for df, key in ((entities, "id"), (properties, "entity_id"))
    )


def clone_subtrees(entities: DataFrame, old: str, new: str, suffix: str) -> DataFrame:
    """Return clones of the entities of type ``old`` and their descendants, with ``source_id``.

    Clones of type ``old`` get type ``new`` and ``suffix`` appended to their name and path. The
    others keep their type and name and get a path under their new parent. ``parent_id`` is
    remapped to the parent's clone if there is one.
    """
    is_subtree_root = expr("_distance = 0")
    sources = select_subtrees(entities, old, concat("path", lit(suffix))).withColumns(
        {
            "source_id": col("id"),
            "type": when(is_subtree_root, new).otherwise(col("type")),
            "name": concat("name", when(is_subtree_root, suffix).otherwise("")),
            "path": col("_trail"),
        }
    )
    clones = assign_ids(sources.drop(*_POINTER_COLUMNS), entities, "source_id")
    parent_lookup = clones.selectExpr("source_id AS parent_id", "id AS _parent_clone")
    return (
        lookup_join(clones, parent_lookup, "parent_id")
        .withColumn("parent_id", coalesce("_parent_clone", "parent_id"))
        .drop("_parent_clone")
    )


def find_reachable_ids(
    entities: DataFrame, start_ids: DataFrame, *columns: str
) -> DataFrame:
    """Return each ``id`` in ``start_ids`` and all ids reachable from them via any of ``columns``.

    Besides its links, each entity has a shortcut pointer whose length doubles every iteration, so
    a long chain of one link type takes only a few iterations. Traversal stops when an iteration
    finds no new ids, so it terminates on cycles.
    """
    links = entities.select("id", *columns, coalesce(*columns).alias("shortcut"))
    targets = explode(array(*columns, "shortcut")).alias("id")
    first_hop = lookup_join(
        links, start_ids, "id", how="left_semi", screen=True
    ).select(targets)
    visited = materialize(start_ids.union(first_hop).dropna().distinct(), "reached")
    n_visited = 0
    # Only link targets can be visited from here on. This prunes the leaves, which are most entities.
    links = links.join(links.select(targets).distinct(), "id", "left_semi")
    while n_visited < (n_visited := visited.count()):
        links = materialize(links, "links")
        next_hop = lookup_join(
            links, visited, "id", how="left_semi", screen=True
        ).select(targets)
        visited = materialize(visited.union(next_hop).dropna().distinct(), "reached")
        doubled_links = lookup_join(
            links, links.selectExpr("id AS shortcut", "shortcut AS _next"), "shortcut"
        )
        links = doubled_links.select("id", *columns, col("_next").alias("shortcut"))
    return visited


def _resolve_pointers_with_paths(pointers: DataFrame) -> DataFrame:
    """Resolve pointers without letting the paths in cycles grow as long as the deepest chain.

    Most trees resolve within ``UNCHECKED_DEPTH``. Otherwise, cycles are first detected without
    building paths, and only the paths that lead to an anchor are extended.
    """
    pointers, converged = _resolve_pointers(pointers, UNCHECKED_DEPTH)
    if converged:
        return pointers
    statuses, _ = _resolve_pointers(pointers.withColumn("_trail", expr("string(NULL)")))
    anchored = pointers.join(statuses.filter("_status = 'found'"), "id", "left_semi")
    return _resolve_pointers(anchored)[0].union(
        statuses.filter("_status IS DISTINCT FROM 'found'")
    )


def _resolve_pointers(
    pointers: DataFrame, max_depth: float = math.inf
) -> tuple[DataFrame, bool]:
    """Run pointer jumping and return the pointers and whether they converged within ``max_depth``.

    Each iteration extends a pointer by its target's pointer, so the search depth at least doubles
    and the iteration count is logarithmic in the tree depth. Any chain that ends beyond the search
    depth contains one that resolves right at the limit. Once there is no such chain, only cycles
    remain, and their status stays null.
    """
    resolved_dfs = []
    current = materialize(pointers, "pointers")
    while True:
        targets = _select_pointer_targets(union_all([*resolved_dfs, current]))
        resolved_dfs.append(current.filter("_status IS NOT NULL"))
        current = materialize(
            _jump_pointers(current.filter("_status IS NULL"), targets), "pointers"
        )
        search_depth, max_resolved_depth = current.selectExpr(
            "max(_distance) FILTER (WHERE _status IS NULL)",
            "max(_distance) FILTER (WHERE _status IS NOT NULL)",
        ).first()
        converged = search_depth is None or max_resolved_depth != search_depth - 1
        if converged or search_depth >= max_depth:
            return union_all([*resolved_dfs, current]), converged


def _jump_pointers(pointers: DataFrame, targets: DataFrame) -> DataFrame:
    """Advance the pointers. The join key grows more skewed toward the few entities near the roots."""
    if not can_broadcast(targets):
        return _extend_pointers(salted_join(pointers, targets, "_anchor_id"))
    for _ in range(BROADCAST_HOPS):
        pointers = _extend_pointers(
            pointers.join(broadcast(targets), "_anchor_id", "left")
        )
    return pointers


def _select_pointer_targets(pointers: DataFrame) -> DataFrame:
    return pointers.selectExpr(
        "id AS _anchor_id", *(f"{name} AS _tip{name}" for name in _POINTER_COLUMNS)
    )


def _extend_pointers(joined: DataFrame) -> DataFrame:
    """Extend each unresolved pointer by its target's pointer. A missing target marks it ``lost``."""
    update_sql = {
        "_status": "if(_tip_distance IS NULL, 'lost', _tip_status)",
        "_anchor_id": "_tip_anchor_id",
        "_distance": "_distance + coalesce(_tip_distance, 0)",
        "_trail": "concat(_tip_trail, _trail)",
    }
    updates = {
        name: expr(f"if(_status IS NULL, {sql}, {name})")
        for name, sql in update_sql.items()
    }
    return joined.withColumns(updates).drop(
        *(f"_tip{name}" for name in _POINTER_COLUMNS)
    )
