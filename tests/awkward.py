"""Generate a small random dataset with a high rate of edge cases.

All data is synthetic, including the malformed property JSON and reply bodies. Keys, values and
timestamps are drawn from small pools, so ties, duplicates, cycles and near matches are frequent.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from graphsync.model import EDGE, KINDS, NODE
from graphsync.remote.protocol import GET, TASKS, Task

CUTOFF = 1_710_460_800
ROOT = ("market", "mkt-central")
# One minute before the European daylight saving time transition.
FIRST_CALL_TIME = datetime(2024, 3, 31, 1, 59)

LABELS = ["account", "account", "category", "product", "market", "Account", ""]
NAMES = [
    *"abcdefg",
    "A",
    " a",
    "a\t",
    "",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f642",
    'q"\\',
    "mkt-central",
]
EDGE_LABELS = [
    "FOLLOWS",
    "FOLLOWS",
    "CHILD_OF",
    "CHILD_OF",
    "IN_CATEGORY",
    "SAME_AS",
    "child_of",
    "",
    "USES",
]
PROPERTY_NAMES = [
    "a",
    "a",
    "b",
    "",
    "source",
    "Source",
    "nodeId",
    "price",
    "weight_g",
    "tag",
    "segment",
]
VALUES = [
    None,
    "",
    "1",
    "1",
    "2",
    "10",
    "1.5",
    "1.505",
    "7\n",
    " 1",
    "\x1f",
    "\uff5e",
    "\U0001f642",
]
TIMESTAMPS = [
    0,
    -1,
    -3_600,
    -3_601,
    7,
    49,
    77,
    110,
    700,
    CUTOFF - 1,
    CUTOFF,
    CUTOFF + 1,
    CUTOFF * 1_000,
]
MALFORMED_PROPERTIES = [
    *("", "null", "[", "[null]", "[7]", "[] x", "[] ]", "[][]"),
    *('{"name":"a"}', "[{'name':'a'}]", '[{"name":1}]', "[{}]"),
]
BAD_PAYLOADS = ["[]", "{", '{"var":{}}', '{"var":[]}']
BAD_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '{"data":null}',
    '{"data":{"other":{}}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = EdgeCaseGenerator(seed)
    tables = {
        **generator.graph_tables(),
        **generator.key_lists(),
        **generator.call_log(),
    }
    return tables | generator.later_graph(tables)


class EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        nodes = sorted(
            {(self.choice(LABELS), self.choice(NAMES)) for _ in range(110)} | {ROOT}
        )
        edges = {
            (*self.choice(nodes), *self.choice(nodes), self.choice(EDGE_LABELS))
            for _ in range(200)
        }
        edges |= {
            (*key, *key, self.choice(EDGE_LABELS)) for key in self.sample(nodes, 8)
        }
        edges |= {(*key, *ROOT, "USES") for key in self.sample(nodes, 4)}
        edges |= {
            (*key[2:4], *key[:2], key[4]) for key in self.sample(sorted(edges), 15)
        }
        self.keys = {NODE: nodes, EDGE: sorted(edges)}
        self.usual = {
            key: (self.entries(), self.choice(TIMESTAMPS))
            for kind in KINDS
            for key in self.keys[kind]
        }

    def graph_tables(self) -> dict[str, list[tuple]]:
        """Generate the export and stored tables. The export omits one node label and one edge label entirely."""
        node_ids = {key: f"n{self.getrandbits(40):x}" for key in self.keys[NODE]}
        stored_keys = [
            key for key in self.keys[NODE] if self.sometimes(0.75) or key[1] == ROOT[1]
        ]
        node_rows = self.repeated(
            [self.export_row(self.choice(self.keys[NODE])) for _ in range(130)]
        )
        edge_rows = self.repeated(
            [self.export_row(self.choice(self.keys[EDGE])) for _ in range(450)]
        )

        def make_stored_edge(key: tuple) -> tuple:
            edge_id = f"e{self.getrandbits(40):x}"
            endpoint_ids = [
                "old" if self.sometimes(0.1) else node_ids[endpoint]
                for endpoint in (key[:2], key[2:4])
            ]
            return (edge_id, *endpoint_ids, *key, *self.version(key))

        return {
            "raw_nodes": [row for row in node_rows if row[0] != "Account"],
            "raw_edges": [row for row in edge_rows if row[4] != "USES"],
            "stored_nodes": [
                (node_ids[key], *key, *self.version(key)) for key in stored_keys
            ],
            "stored_edges": [
                make_stored_edge(key) for key in self.keys[EDGE] if self.sometimes(0.7)
            ],
        }

    def later_graph(self, tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
        """Generate a later snapshot that retains most stored records, usually with the same IDs."""
        snapshot = {}
        for kind, key_pool in self.keys.items():
            n_ids = len(kind.ids)
            ids = {
                row[n_ids:-2]: row[:n_ids]
                for row in tables[f"stored_{kind.plural}"]
                if self.sometimes(0.8)
            }
            snapshot[f"later_{kind.plural}"] = [
                (*ids.get(key, [f"new{index}"] * n_ids), *key, *self.version(key))
                for index, key in enumerate(key_pool)
                if self.sometimes(0.65)
            ]
        return snapshot

    def key_lists(self) -> dict[str, list[tuple]]:
        tables = {}
        for kind, pool in self.keys.items():
            tables[f"{kind.name}_keys"] = self.repeated(
                [self.holed(self.choice(pool)) for _ in range(len(pool) // 10)]
            )
            deletions = [
                (*self.holed(key), self.version(key)[1])
                for key in self.choices(pool, k=len(pool) // 3)
            ]
            tables[f"{kind.name}_deletes"] = self.repeated(deletions)
        return tables

    def call_log(self) -> dict[str, list[tuple]]:
        requests = []
        replies = [(10_000, FIRST_CALL_TIME, 200, "{}")]
        for batch_id in range(160):
            task = self.choice(list(TASKS.values()))
            keys = self.choices(self.keys[task.kind][::3], k=self.choice([1, 2, 3, 12]))
            records = [self.wire_record(task, key) for key in keys]
            for attempt in self.choice([[1], [1, 2]]):
                request_id = len(requests)
                sent_records = records if attempt == 1 else self.choices(records, k=2)
                sent_at = FIRST_CALL_TIME + timedelta(
                    minutes=self.choice([0, 1, 16, 60]),
                    microseconds=self.choice([0, -1]),
                )
                payload = (
                    self.choice(BAD_PAYLOADS)
                    if self.sometimes(0.05)
                    else json.dumps({"var": sent_records})
                )
                requests.append(
                    (request_id, batch_id, attempt, task.name, sent_at, payload)
                )
                if self.sometimes(0.9):
                    latency = timedelta(
                        seconds=self.choice([-1, 0, 3, 60, 4_000]),
                        microseconds=self.choice([0, 1]),
                    )
                    http_status = self.choice([*[200] * 12, 502, None])
                    replies.append(
                        (
                            request_id,
                            sent_at + latency,
                            http_status,
                            self.reply_body(task, sent_records),
                        )
                    )
        return {"bulk_requests": requests, "bulk_replies": self.repeated(replies)}

    def sometimes(self, probability: float) -> bool:
        return self.random() < probability

    def entries(self) -> list[dict]:
        size = self.choice([0, 1, 1, 2, 4])
        return [
            {"name": self.choice(PROPERTY_NAMES), "value": self.choice(VALUES)}
            for _ in range(size)
        ]

    def version(self, key: tuple) -> tuple[list[dict], int | None]:
        """Return properties and a timestamp, biased toward the key's defaults so that versions often match."""
        properties, ts = self.usual[key]
        properties = properties if self.sometimes(0.6) else self.entries()
        properties = properties + [
            {"name": "source", "value": self.choice(VALUES)}
        ] * self.choice([0, 0, 1])
        shuffled = self.sample(properties, len(properties))
        return shuffled, (
            None
            if self.sometimes(0.05)
            else ts if self.sometimes(0.6) else self.choice(TIMESTAMPS)
        )

    def holed(self, key: tuple) -> tuple:
        return tuple(None if self.sometimes(0.02) else field for field in key)

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def respelled(self, entry: dict) -> dict:
        name, value = entry["name"], entry["value"]
        short_forms = {None: {"name": name}, "1": {"name": name, "value": 1}}
        return self.choice(
            [
                entry,
                short_forms.get(value, {"value": value, "name": name, "extra": [1]}),
            ]
        )

    def export_row(self, key: tuple) -> tuple:
        properties, ts = self.version(key)
        properties = [self.respelled(entry) for entry in properties]
        text = json.dumps(
            properties,
            ensure_ascii=self.sometimes(0.5),
            indent=self.choice([None, None, 1]),
        )
        text = text + self.choice(["", "", " \n"])
        key = self.holed(key)
        text = (
            None
            if self.sometimes(0.1)
            else self.choice(MALFORMED_PROPERTIES) if self.sometimes(0.1) else text
        )
        return (*key, text, ts, self.randrange(6))

    def wire_record(self, task: Task, key: tuple) -> dict:
        record = {
            name: field
            for name, field in zip(task.kind.wire_key, self.holed(key))
            if field is not None
        }
        return (
            record
            if task.verb == GET
            else record | dict(zip(["properties", "timestamp"], self.version(key)))
        )

    def listing(self, task: Task, record: dict) -> dict:
        ts = record.get("timestamp", 5)
        key = tuple(record.get(name) for name in task.kind.wire_key)
        return {
            **record,
            **{name: f"id{self.randrange(9)}" for name in task.kind.wire_ids},
            "properties": self.version(key)[0] if key in self.usual else [],
            "timestamp": self.choice([ts, ts, ts, ts, str(ts), None, 12.5, "soon", 3]),
        }

    def reply_body(self, task: Task, sent_records: list[dict]) -> str | None:
        items = [
            self.listing(task, record)
            for record in sent_records
            for _ in range(self.choice([0, 1, 1, 1, 2]))
        ]
        unrequested_item = self.listing(
            task, dict(zip(task.kind.wire_key, self.choice(self.keys[task.kind])))
        )
        items += [unrequested_item] * self.choice([0, 0, 0, 1])
        status = self.choice(["SUCCESS", "FAILED"])
        summary = {
            "successCount": len(items),
            "failureCount": len(sent_records) - len(items),
            "status": status,
        }
        result = {name: value for name, value in summary.items() if self.sometimes(0.9)}
        result[task.kind.plural] = None if self.sometimes(0.05) else items
        body = json.dumps({"data": {task.field: result}})
        if self.sometimes(0.15):
            return self.choice(
                [
                    *BAD_BODIES,
                    body[:-1],
                    body + "}",
                    body + " x",
                    '{"errors":[],' + body[1:],
                ]
            )
        return body
