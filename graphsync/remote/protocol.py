"""The remote store's bulk operations, and the log in which calls to them are kept."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from graphsync.model import EDGE, NODE, Kind

BATCH_SIZE = 1_000
MAX_ATTEMPTS = 2

# ``client(task, payload, attempt)`` makes one call and returns its HTTP status and body. It runs on
# executors, so it must be picklable. A lost task is run again, so a call may be made more than once.
Client = Callable[[str, str, int], tuple[int, str]]

REQUEST_LOG_SCHEMA = "request_id bigint, batch_id bigint, attempt int, task string, sent_at timestamp_ntz, payload string"
REPLY_COLUMNS = "received_at timestamp_ntz, http_status int, body string"
REPLY_LOG_SCHEMA = f"request_id bigint, {REPLY_COLUMNS}"
CALL_SCHEMA = f"{REQUEST_LOG_SCHEMA}, {REPLY_COLUMNS}"

INSERT = "Insert"
UPDATE = "Update"
DELETE = "Delete"
GET = "Get"
WRITE_VERBS = (INSERT, UPDATE, DELETE)


@dataclass(frozen=True)
class Task:
    """A bulk operation. ``field`` is its name in the store's schema, under which the reply comes back."""

    verb: str
    kind: Kind
    field: str

    @property
    def name(self) -> str:
        return f"{self.verb}{self.kind.plural.title()}"

    @property
    def document(self) -> str:
        """The GraphQL text of the operation, which takes its records from the variable ``var``."""
        counts = "successCount failureCount"
        record = " ".join([*self.kind.wire_ids, *self.kind.wire_key, "timestamp"])
        input_type = f"{self.kind.name.title()}Input"
        if self.verb == GET:
            operation = "query"
            input_type = f"Get{input_type}"
            record = f"{record} properties {{ name value }}"
        else:
            operation, counts = "mutation", f"status {counts}"
        selection = f"{counts} {self.kind.plural} {{ {record} }}"
        return f"{operation} {self.name}($var: [{input_type}!]!) {{ {self.field}(input: $var) {{ {selection} }} }}"


# The bulk operations of the store's API.
TASKS = {
    task.name: task
    for task in (
        Task(INSERT, NODE, "createNodeBulk"),
        Task(UPDATE, NODE, "updateNodeBulk"),
        Task(DELETE, NODE, "deleteNodeBulk"),
        Task(INSERT, EDGE, "createEdgeBulk"),
        Task(UPDATE, EDGE, "updateEdgeBulk"),
        Task(DELETE, EDGE, "deleteEdgeBulk"),
        Task(GET, NODE, "getNodesBulk"),
        Task(GET, EDGE, "getEdgesBulk"),
    )
}


def get_task(name: str) -> Task:
    if name not in TASKS:
        raise ValueError(f"unknown task {name!r}; choose from {', '.join(TASKS)}")
    return TASKS[name]


def get_task_names(*verbs: str, kind: Kind | None = None) -> list[str]:
    """The tasks with one of these verbs and of this kind. Leaving either out means any."""
    return [
        name
        for name, task in TASKS.items()
        if task.verb in (verbs or [task.verb]) and kind in (None, task.kind)
    ]


def get_task_name(verb: str, kind: Kind) -> str:
    return get_task_names(verb, kind=kind)[0]
