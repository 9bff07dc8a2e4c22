"""Apply task actions to a single parsed document."""

from collections.abc import Sequence

from typeshift.functions.edits import ConversionFailed
from typeshift.functions.jsontext import stored_form
from typeshift.functions.tasktree import Task, find_tasks
from typeshift.plans.actions import MigrateTasks, Step

OUTCOME_SCHEMA = """
    opened array<int>, rewritten array<int>, n_matched int, max_depth int,
    failures array<struct<
        step:int, reason:string, phase_no:int, task_no:int, field:string, stored_value:string
    >>,
    warnings array<struct<
        step:int, phase_no:int, task_no:int, edit_no:int, verb:string, field:string, reason:string
    >>
"""


def apply_steps(document: dict, steps: Sequence[Step], single_task: bool) -> dict:
    """Apply ``steps`` to ``document`` in place and return the outcome. Each step is atomic."""
    tasks = find_tasks(
        document, single_task, any(step.action.subtasks for step in steps)
    )
    outcome = {
        "opened": [step.number for step in steps],
        "rewritten": [],
        "n_matched": 0,
        "max_depth": 0,
        "failures": [],
        "warnings": [],
    }
    for step in steps:
        if matches := _find_matching_tasks(tasks, step.action):
            _apply_step(step, matches, outcome)
    return outcome


def unreadable(steps: Sequence[Step]) -> dict:
    """Return the outcome for an unreadable payload, with a failure for each step."""
    failures = [(step.number, "unreadable", None, None, None, None) for step in steps]
    return {"opened": [step.number for step in steps], "failures": failures}


def retyped(fields: dict, new_type: str) -> dict:
    """Return a shallow copy of ``fields`` with ``type`` set to ``new_type`` as the last key."""
    copy = dict(fields)
    copy.pop("type", None)
    copy["type"] = new_type
    return copy


def _find_matching_tasks(tasks: list[Task], action: MigrateTasks) -> list[Task]:
    key, type_name = action.parent_key, action.type
    return [
        task
        for task in (tasks if key else ())
        if isinstance(target := task.body.get(key), dict)
        and target.get("type") == type_name
        and (action.subtasks or task.depth == 1)
    ]


def _apply_step(step: Step, matches: list[Task], outcome: dict) -> None:
    """Edit copies of the matched objects, replacing the originals only if no edit fails."""
    step_no, action = step
    edited_objects, warnings = [], []
    for task in matches:
        location = (task.phase_no, task.task_no)
        fields = retyped(task.body[action.parent_key], action.new_type)
        try:
            for edit_no, edit in enumerate(action.edits, 1):
                if not edit.apply(fields):
                    skip_details = (edit_no, edit.verb, edit.name, edit.skip_reason)
                    warnings.append((step_no, *location, *skip_details))
        except ConversionFailed as error:
            stored_value = stored_form(error.value)
            outcome["failures"].append(
                (step_no, "conversion", *location, error.name, stored_value)
            )
            return
        edited_objects.append(fields)
    for task, fields in zip(matches, edited_objects):
        task.body[action.parent_key] = fields
    outcome["rewritten"].append(step_no)
    outcome["warnings"] += warnings
    outcome["n_matched"] += len(matches)
    outcome["max_depth"] = max(outcome["max_depth"], *(task.depth for task in matches))
