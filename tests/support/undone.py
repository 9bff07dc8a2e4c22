"""Pure-Python reference for undoing an entity migration, using full snapshots and no journal."""

ENTITY_ID_COLUMNS = {"entities": "id", "entity_properties": "entity_id"}
_RENAME_COLUMNS = {"entities": "type", "entity_properties": "name"}
_FOREIGN_KEYS = {
    "entities": ("parent_id", "secured_ci"),
    "entity_properties": ("entity_id",),
}


def build_expected_undo_log(
    before: dict, after: dict, surviving_ids: dict, current: dict
) -> list[tuple]:
    """Return the changes and conflicts expected from undoing a migration.

    ``before``, ``after`` and ``current`` hold rows keyed by table and ID. ``surviving_ids`` holds,
    for each table, the IDs of the original rows that the migration did not delete.
    """
    conflict_ids = _find_retained_ids(before, after, surviving_ids, current)
    log = [("entities", key, "conflict", None) for key in conflict_ids]
    for table, entity_id_column in ENTITY_ID_COLUMNS.items():
        restored = dict(current[table])
        rename_column = _RENAME_COLUMNS[table]
        for key, row in after[table].items():
            if row[entity_id_column] in conflict_ids:
                continue
            if key not in surviving_ids[table]:
                restored.pop(key, None)
            elif row != before[table][key]:
                restored[key] = restored[key] | {
                    rename_column: before[table][key][rename_column]
                }
        max_id = max([-1, *before[table], *after[table], *current[table]])
        for key, row in sorted(before[table].items()):
            if (
                key not in surviving_ids[table]
                and row[entity_id_column] not in conflict_ids
            ):
                if restored.setdefault(key, row) != row:
                    max_id += 1
                    restored[max_id] = row | {"id": max_id}
        for key in restored.keys() | current[table].keys():
            old, new = current[table].get(key), restored.get(key)
            if not (old and new):
                log.append((table, key, "delete" if old else "insert", None))
            elif old != new:
                log.append(
                    (table, key, "update", ",".join(c for c in old if old[c] != new[c]))
                )
    return log


def _find_retained_ids(
    before: dict, after: dict, surviving_ids: dict, current: dict
) -> set[int]:
    def get_references(snapshot: dict) -> set[tuple]:
        return {
            (t, r["id"], r[c])
            for t in ENTITY_ID_COLUMNS
            for r in snapshot[t].values()
            for c in _FOREIGN_KEYS[t]
        }

    def is_overwritten(table: str, key: int) -> bool:
        row = current[table].get(key)
        migrated = after[table].get(key)
        if key not in surviving_ids[table]:
            return row not in (None, migrated)
        return not row or any(
            row[c] != migrated[c]
            for c in (ENTITY_ID_COLUMNS[table], _RENAME_COLUMNS[table])
        )

    clone_ids = after["entities"].keys() - surviving_ids["entities"]
    conflict_ids = {
        target
        for *_, target in get_references(current) - get_references(after)
        if target in clone_ids
    }
    known_ids = before["entities"].keys() | after["entities"].keys()
    for table, entity_id_column in ENTITY_ID_COLUMNS.items():
        for key in before[table].keys() | after[table].keys():
            old, new = before[table].get(key), after[table].get(key)
            if old != new or key not in surviving_ids[table]:
                entity_ids = {
                    row[entity_id_column] for row in (old, new) if row
                } & known_ids
                conflict_ids |= {
                    entity_id
                    for entity_id in entity_ids
                    if is_overwritten("entities", entity_id)
                }
                if new and is_overwritten(table, key):
                    conflict_ids.add(new[entity_id_column])
    return conflict_ids
