"""Traverse the task tree of a release or backup document."""

from dataclasses import dataclass

SCRIPT_KEY = "pythonScript"


@dataclass(slots=True, eq=False, repr=False)
class Task:
    """A task object and its location. Positions are 1-based; a backup's root is task 0 of phase 0.

    ``task_no`` is the position of its top-level ancestor, or its own if it is a top-level task.
    """

    phase_no: int
    task_no: int
    position: int
    body: dict
    depth: int = 1
    parent: "Task | None" = None

    @property
    def path(self) -> list[int]:
        """The positions from the top-level task down to this one."""
        task, positions = self, []
        while task:
            positions.append(task.position)
            task = task.parent
        return positions[::-1]

    @property
    def script(self) -> dict | None:
        script = self.body.get(SCRIPT_KEY)
        return script if isinstance(script, dict) else None


def find_tasks(document: dict, single_task: bool, subtasks: bool) -> list[Task]:
    """Return the top-level tasks in document order, optionally with their subtasks depth-first.

    Missing keys and values of an unexpected type are skipped without raising an error.
    """
    if single_task:
        top_level = [Task(0, 0, 0, document)]
    else:
        top_level = [
            Task(phase_no, task_no, task_no, body)
            for phase_no, phase in _get_child_objects(document, "phases")
            for task_no, body in _get_child_objects(phase, "tasks")
        ]
    if not subtasks:
        return top_level
    tasks, stack = [], top_level[::-1]
    while stack:
        task = stack.pop()
        tasks.append(task)
        if "tasks" in task.body:
            for position, body in reversed(_get_child_objects(task.body, "tasks")):
                location = task.phase_no, task.task_no, position
                stack.append(Task(*location, body, task.depth + 1, task))
    return tasks


def _get_child_objects(parent: dict, key: str) -> list[tuple[int, dict]]:
    items = parent.get(key)
    if not isinstance(items, list):
        return []
    return [
        (position, item)
        for position, item in enumerate(items, 1)
        if isinstance(item, dict)
    ]
