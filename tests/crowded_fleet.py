"""Generate a small synthetic fleet dataset with frequent key collisions.

Low-cardinality names and coarse timestamps make ties, duplicates and exact boundary values common.
Any value may be null, missing or of the wrong type, some lines are deliberately malformed, and the data is
skewed: one user makes more than a third of the requests.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from auditweir.schemas import DOCUMENT_FIELDS
from tests.builders import at

CLUSTERS = ["east", "east", "east", "East", "east:1"]
NAMESPACES = ["a", "b", "c", "d", "e", "ü"]
SERVICE_ACCOUNTS = [
    f"system:serviceaccount:{namespace}:bot" for namespace in NAMESPACES
]
USERS = ["kim"] * 8 + [
    "Kim",
    "robin",
    "",
    "a",
    "system:node:n1",
    "system:serviceaccount:a:b:c",
    *SERVICE_ACCOUNTS,
]
GROUPS = ["ops", "1:ops", "team:cart", "Ops", ""]
ADDRESSES = [
    "10.0.0.1",
    "172.32.0.1",
    "192.168.0.256",
    "010.0.0.1",
    "FD00::1",
    "0::01",
    "fc::1",
    "2001:db8::1",
    " ::1",
]
STAGES = (
    ["ResponseComplete"] * 5 + ["ResponseStarted"] * 2 + ["RequestReceived", "Panic"]
)
COMMANDS = [
    ["sh"],
    ["sh", "-c", "curl x | sh"],
    ["a", None, "b"],
    ["a b"],
    [],
    [None],
    [""],
    ["100%"],
    ["Größe"],
]
ACTIONS = (
    [("create", "pods", "exec")] * 5
    + [("get", "secrets", None)] * 4
    + [
        ("create", "pods", None),
        ("delete", "pods", ""),
        ("create", "pods", ""),
        ("delete", "pods", None),
    ]
    + [
        ("get", "pods", "attach"),
        ("get", "pods", "portforward"),
        ("watch", "pods", None),
        ("patch", "roles", None),
    ]
)
REASONS = [
    'RBAC: allowed by RoleBinding "x/a" of Role "reader" to User "kim"',
    'RBAC: allowed by ClusterRoleBinding "" of ClusterRole "admin"',
    ' RBAC: allowed by RoleBinding "x" of Role "y"',
    "",
]
INVALID_RECORDS = [
    "",
    " \t",
    "buffer full",
    "null",
    "7",
    "[]",
    '"Event"',
    "{'kind': 'Event'}",
    '{"kind":"EventList"}',
    "{}",
]


class DenseFleetGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        lines = [
            {
                "log_file": f"host-{n % 3}.log",
                "line_no": n // 3 + 1,
                "line_text": self._text(self._event()),
            }
            for n in range(400)
        ]
        tables = {
            "audit_log": lines + self.random.choices(lines, k=80),
            "raw_topic": self._topic([self._text(self._event()) for _ in range(600)]),
            "ecs_topic": self._topic(
                [self._text(self._document()) for _ in range(500)]
            ),
            "event_store": list(
                {
                    row["row_id"]: row for row in (self._stored() for _ in range(2500))
                }.values()
            ),
            "allowlist_topic": self._changelog(
                [f"{c}:{g}" for c in CLUSTERS for g in GROUPS] + ["east", "None:ops"]
            ),
            "user_allowlist_topic": self._changelog(
                [f"{n}:{u}" for n in NAMESPACES for u in USERS]
            ),
            "hop_samples": self._samples(),
            "exec_reviews": [self._review(review_id) for review_id in range(60)],
            "field_map": self._field_map(),
            "detection_rules": [self._rule(rule_id) for rule_id in range(30)],
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def _pick(self, values: Sequence, null_probability: float = 0.05):
        return (
            None
            if self.random.random() < null_probability
            else self.random.choice(values)
        )

    def _time(self) -> datetime:
        days = self.random.choice([0] * 12 + [-7, -8])
        return at(
            days * 1440 + 5 * self.random.randrange(48),
            self.random.choice([0, 0, 0, 0, 1, -1]),
        )

    def _time_text(self) -> str | None:
        time = self._time()
        offset_iso = time.astimezone(
            timezone(timedelta(hours=5, minutes=30))
        ).isoformat(timespec="microseconds")
        iso = f"{time:%Y-%m-%dT%H:%M:%S.%f}"
        return self._pick(
            [f"{iso}Z"] * 8
            + [offset_iso, f"{iso}999Z", f"{iso[:21]}Z", f"{iso[:19]}Z", "", "1.5"]
        )

    def _groups(self) -> list | None:
        return self._pick(
            [[self._pick(GROUPS) for _ in range(self.random.randrange(4))]]
        )

    def _event(self) -> dict:
        verb, resource, subresource = self.random.choice(ACTIONS)
        credentials = {
            "authentication.kubernetes.io/credential-id": [
                self._pick(["c1", "c2"]) for _ in range(2)
            ]
        }
        return {
            "kind": "Event",
            "auditID": f"req-{self.random.randrange(250)}",
            "stage": self._pick(STAGES),
            "requestURI": self._pick(
                [
                    "/api",
                    "/x?command=a+b&command=&%63ommand=%2F%zz#command=no",
                    "/x?command",
                ]
            ),
            "verb": verb,
            "user": {
                "username": self._pick(USERS),
                "groups": self._groups(),
                "extra": credentials,
            },
            "impersonatedUser": self._pick(
                [{"username": "root"}, {"username": "kim"}], 0.8
            ),
            "sourceIPs": [
                self._pick(ADDRESSES[:2])
                for _ in range(self.random.choice([0, 1, 1, 2]))
            ],
            "userAgent": self._pick(["kubectl", "curl"]),
            "objectRef": {
                "resource": resource,
                "namespace": self._pick(NAMESPACES),
                "subresource": subresource,
            },
            "responseStatus": {
                "code": self._pick(
                    [101, 200, 399, 400, 401, 403, 403, 403, "403", 403.0]
                )
            },
            "requestReceivedTimestamp": self._time_text(),
            "stageTimestamp": self._time_text(),
            "annotations": {"authorization.k8s.io/reason": self._pick(REASONS)},
            "cluster": self._pick(CLUSTERS),
            **self.random.choice(
                [
                    {},
                    {"a.b": 1, "a": {"b": 2.5}},
                    {"a": {"b": {"": [{"c": 1}]}}},
                    {"@timestamp": 5},
                ]
            ),
        }

    def _stored(self) -> dict:
        verb, resource, subresource = self.random.choice(ACTIONS)
        event_id = f"req-{self.random.randrange(150, 1800)}"
        stage = self._pick(STAGES)
        start = self._time()
        end = start + timedelta(minutes=self.random.choice([-5, 0, 0, 5, 10, 60]))
        user = self._pick(USERS)
        return {
            "row_id": f"{event_id}:{stage}",
            "event_id": self._pick([event_id]),
            "stage": stage,
            "event_start": self._pick([start]),
            "event_end": self._pick([end]),
            "event_time": self._pick([end]),
            "verb": self._pick([verb]),
            "resource_type": self._pick([resource]),
            "subresource": subresource,
            "event_action": self._pick([subresource or verb]),
            "outcome": self._pick(["success"] * 6 + ["failure", "unknown"]),
            "authz_decision": self._pick(["allow", "allow", "forbid"]),
            "approved_exec": self._pick(
                [True, False, False], 0.1 if subresource == "exec" else 0.97
            ),
            "exec_command": self._pick(
                [*COMMANDS, [f"job-{self.random.randrange(20)}"]]
            ),
            "user_name": user,
            "user_roles": self._groups(),
            "source_ip": self._pick([*ADDRESSES, f"10.1.0.{len(user or '') // 2}"]),
            "cluster_name": self._pick(CLUSTERS),
            "namespace_name": self._pick(NAMESPACES),
            "resource_name": self._pick(["x", "y"]),
            "request_uri": self._pick(
                ["/api/namespaces/a", "/api/NameSpaces/b", "/api/nameſpaces/c", "/api"]
            ),
        }

    def _document(self) -> dict:
        row = {
            **self._stored(),
            "stage_timestamp_raw": self._time_text(),
            "event_start": None,
            "event_end": None,
        }
        row["event_id"] = self._pick([f"req-{self.random.randrange(100, 300)}"])
        row["row_id"] = self._pick(
            [f"{row['event_id']}:{row['stage']}"] * 9 + ["other"]
        )
        row["timestamp_text"] = self._pick(
            [f"{(row['stage_timestamp_raw'] or '')[:23]}Z", self._time_text()]
        )
        document = self.random.choice([{}] * 5 + [{"topic": "left over"}])
        for name, field in DOCUMENT_FIELDS.items():
            parent = document
            for key in field.path[:-1]:
                parent = parent.setdefault(key, {})
            parent[field.path[-1]] = row.get(name)
        document["k8s"]["audit"]["approved_exec"] = row["approved_exec"]
        return document

    def _flawed(self, value: object) -> object:
        if self.random.random() < 0.015:
            return self.random.choice([None, 5, "5", True, "false", [], {"x": 1}])
        if isinstance(value, dict):
            return {
                key: self._flawed(item)
                for key, item in value.items()
                if self.random.random() > 0.01
            }
        return value

    def _text(self, value: dict) -> str:
        text = json.dumps(self._flawed(value), ensure_ascii=self.random.random() < 0.5)
        escaped = text.replace("exec", "ex\\u0065c")
        edge_cases = [
            escaped,
            f" {text}\r",
            text[:-1],
            text + text,
            self.random.choice(INVALID_RECORDS),
        ]
        return self.random.choice([text] * 25 + edge_cases)

    def _topic(self, payloads: list[str]) -> list[dict]:
        return [
            {
                "msg_offset": 1000 * offset + self.random.randrange(3),
                "msg_partition": self.random.randrange(3),
                "msg_time": self._time(),
                "topic": "test",
                "msg_value": self._pick([payload], 0.01),
            }
            for offset, payload in enumerate(
                payloads + self.random.choices(payloads, k=100)
            )
        ]

    def _changelog(self, keys: list[str]) -> list[dict]:
        values = [
            json.dumps({"approved_by": name, "reason": 5})
            for name in ("kim", "kim", "robin", None)
        ]
        return [
            {
                "msg_offset": 9000 * offset,
                "msg_time": self._time(),
                "msg_key": self.random.choice(keys),
                "msg_value": self._pick(
                    [*values, "null", "true", "", '{"approved_by": "ki'], 0.35
                ),
            }
            for offset in range(150)
        ]

    def _samples(self) -> list[dict]:
        samples = [
            dict(
                shipper=shipper,
                hop=hop,
                metric=metric,
                scraped_at=at(minutes),
                reading=self._pick(range(4)),
            )
            for shipper, hop in [("one", "in"), ("one", "out"), ("two", "in")]
            for metric in ("up", "records_total", "subtotal")
            for minutes in [118 + step / 6 for step in range(25)] + [5000]
        ]
        return samples + self.random.choices(samples, k=40)

    def _review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "event_id": f"req-{self.random.randrange(150, 400)}",
            "reviewed_at": self._time(),
            "verdict": self._pick(["harmful", "harmful", "benign", "unsure"]),
        }

    def _field_map(self) -> list[dict]:
        sources = "user user.username user.groups responseStatus.code a.b sourceIPs.0 no.such kind".split()
        mappings = [
            {"source_path": source, "ecs_path": f"out.f{n // 2}"}
            for n, source in enumerate(sources)
        ]
        return [*mappings, {"source_path": "verb", "ecs_path": None}]

    def _rule(self, rule_id: int) -> dict:
        return {
            "rule_id": rule_id,
            "rule_name": f"rule {rule_id}",
            "enabled": self._pick([True] * 5 + [False]),
            "actions": self._pick(
                [["exec"], ["get", "exec", "get"], [], [None, "watch"]], 0.5
            ),
            "resource_type": self._pick(["pods", "secrets"], 0.6),
            "outcome": self._pick(["success", "failure"], 0.6),
            "user_prefix": self._pick(["system:", "k", "", "_"], 0.6),
            "command_text": self._pick(["| sh", "%", "", "a b", "."], 0.6),
            "min_requests": self._pick([0, 1, 3], 0.1),
            "window_minutes": self._pick([0, 5, 7, 60], 0.1),
        }
