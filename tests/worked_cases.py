"""Small synthetic input tables for each job, with expected results computed by hand, not by a second implementation."""

from __future__ import annotations

import json
import math
from datetime import date

from tests.builders import GRANT_PAYLOAD, at, changelog_rows, exec_event, topic_rows

MICROS_PER_MINUTE = 60_000_000
SUNDAY = date(2026, 3, 15)
MONDAY = date(2026, 3, 16)
MINUTES_PER_WEEK = 7 * 24 * 60
STARTED = "ResponseStarted"
COMPLETE = "ResponseComplete"

CASES: dict[str, tuple[dict[str, list[dict]], list[tuple]]] = {}


def register_case(job: str, *expected: tuple, **tables: list[dict]) -> None:
    CASES[job] = tables, list(expected)


def rows(columns: str, *values: tuple, **common: object) -> list[dict]:
    return [
        {**common, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


def stored(columns: str, *values: tuple, **common: object) -> list[dict]:
    """Build event store rows, by default complete and successful, with sequential row (r0, ...) and event (e0, ...) IDs."""
    defaults = {
        "stage": COMPLETE,
        "outcome": "success",
        "cluster_name": "east",
        "user_name": "kim",
    }
    indexed_rows = enumerate(rows(columns, *values, **common))
    return [
        {"row_id": f"r{index}", "event_id": f"e{index}", **defaults, **row}
        for index, row in indexed_rows
    ]


def iso_timestamp_at(minutes: float) -> str:
    return at(minutes).strftime("%Y-%m-%dT%H:%M:%S.000Z")


def event(audit_id: str, minutes: float = 0, **changes: object) -> dict:
    return exec_event(
        auditID=audit_id, stageTimestamp=iso_timestamp_at(minutes), **changes
    )


def bare_event(audit_id: str, **changes: object) -> dict:
    return {"kind": "Event", "auditID": audit_id, "stage": "S", **changes}


def document(audit_id: str, **changes: object) -> dict:
    """Build the ECS document for `bare_event`, omitting null leaves. `changes` keys are field paths with `__` for dots."""
    doc = dict.fromkeys(["@timestamp", "source", "http", "user_agent"]) | {
        "event": {
            "id": audit_id,
            "type": ["end"],
            "kind": "event",
            "outcome": "unknown",
            "dataset": "k8s.audit",
        },
        "user": {"roles": []},
        "k8s": {"audit": {"stage": "S", "row_id": f"{audit_id}:S", "exec_command": []}},
        "orchestrator": {"type": "kubernetes"},
    }
    for path, value in changes.items():
        *parents, leaf = (
            {"time": "@timestamp"}
            .get(path, path)
            .replace("audit__", "k8s__audit__")
            .split("__")
        )
        node = doc
        for key in parents:
            node[key] = node.get(key) or {}
            node = node[key]
        node[leaf] = value
    return doc


def grants(**approvers: str) -> list[dict]:
    return changelog_rows(
        (f"east:{group}", json.dumps({"approved_by": name}))
        for group, name in approvers.items()
    )


register_case(
    "dedupe_row_id",
    ("a:S", 1, 0, "a", "S", None, 3, 2),
    ("A:S", 0, 2, "A", "S", None, 1, 1),
    ecs_topic=[
        *topic_rows(
            [
                *[document("a", audit__approved_exec=True)] * 2,
                document("A"),
                document("b", audit__row_id=5),
            ]
        ),
        {**topic_rows([document("a")])[0], "msg_partition": 1, "msg_time": at(1)},
    ],
)
register_case(
    "diff_raw_ecs",
    ("same:S", "match", None),
    (
        "altered:S",
        "changed",
        "event.action,http.request.method,k8s.audit.verb,user.roles",
    ),
    ("lost:S", "missing", None),
    ("stray:S", "extra", None),
    raw_topic=topic_rows(
        [
            bare_event("same", verb="old"),
            bare_event("same"),
            bare_event("altered", verb="get"),
            bare_event("lost"),
        ]
    ),
    ecs_topic=topic_rows(
        [
            document("altered"),
            document("altered", user__roles=None),
            document("same", unknown=1),
            document("stray"),
        ]
    ),
)
_MIXED_RECORDS = [
    json.dumps(bare_event("a")),
    json.dumps(bare_event("a")),
    '{"kind":"event"}',
    "5",
    "",
    "{} x",
]
_HOP_TABLES = {
    "audit_log": rows(
        "line_no line_text",
        (0, _MIXED_RECORDS[0]),
        *enumerate(_MIXED_RECORDS),
        log_file="a.log",
    ),
    "raw_topic": topic_rows([*_MIXED_RECORDS, None, {"kind": "Event"}]),
    "ecs_topic": topic_rows(
        [document("a"), document("a"), document("b", audit__row_id=5), "{"]
    ),
}
register_case(
    "hop_metrics",
    ("audit_log", 7, 2, 2, 3, 2),
    ("raw_topic", 8, 3, 2, 3, 1),
    ("ecs_topic", 4, 1, 1, 2, 1),
    **_HOP_TABLES,
)
register_case(
    "monitor_running_hops",
    ("ship", 7, 2, 2, 7, 6),
    ("transform", 8, 3, 2, 3, 3),
    ("load", 4, 1, 1, 2, 1),
    **_HOP_TABLES,
)
register_case(
    "validate_ecs_documents",
    (0, 1, "unreadable"),
    (0, 2, "shape"),
    (0, 2, "row_id"),
    (0, 3, "timestamp"),
    (0, 4, "stray_stamp"),
    ecs_topic=topic_rows(
        [
            document("a", time="x.123Z", audit__stage_timestamp_raw="x.1239Z"),
            "[]",
            document("b", topic="left over", event__id=None),
            document("c", time="x.124Z", audit__stage_timestamp_raw="x.1239Z"),
            document("d", audit__approved_exec=False),
        ]
    ),
)
register_case(
    "trace_event_delivery",
    ("a:S", 2, 1, True, "store", MICROS_PER_MINUTE),
    ("b:S", 1, 0, False, "raw", None),
    ("c:S", 0, 1, False, "ecs", None),
    raw_topic=topic_rows(map(bare_event, "aab")),
    ecs_topic=topic_rows(map(document, "ca")),
    event_store=stored("row_id", ("a:S",), ("z:S",)),
)
register_case(
    "lost_stage_report",
    ("east", SUNDAY, 3, 1, 1, 0.5),
    event_store=stored(
        "event_id stage verb",
        *[
            ("whole", STARTED, "watch"),
            ("whole", COMPLETE, "watch"),
            ("open", STARTED, "watch"),
        ],
        *[("lost", COMPLETE, "watch"), ("short", COMPLETE, "get")],
        event_start=at(0),
    ),
)
register_case(
    "row_id_collisions",
    (f"b:{STARTED}", 3, 2, 1, at(2), at(4)),
    raw_topic=topic_rows(
        [
            event("a"),
            event("a", userAgent="other"),
            event("b"),
            event("b", cluster=...),
            event("b"),
        ]
    ),
)
register_case(
    "ingest_lag_report",
    ("east", SUNDAY, 4, 1, 1, 0, 3 * MICROS_PER_MINUTE, 3 * MICROS_PER_MINUTE),
    raw_topic=topic_rows(
        [
            event("a", 1),
            event("b", 1),
            event("c", 1),
            event("d", 0),
            bare_event("untimed"),
        ]
    ),
)
register_case(
    "topic_order_report",
    (0, 5, 0, 9, 5, 4, 2, 1, 61 * MICROS_PER_MINUTE),
    raw_topic=topic_rows([event("a", 61), event("b", 60), event("c", 1), "junk"])
    + topic_rows([event("d", 0)], 9),
)
register_case(
    "hop_throughput",
    ("h", "in_total", at(0), 5, 0, 1),
    ("h", "in_total", at(3), 4, 1, 2),
    hop_samples=rows(
        "shipper scraped_at reading",
        *[
            ("a", at(0), 10),
            ("a", at(0.5), 15),
            ("a", at(0.5), 15),
            ("a", at(1), None),
            ("a", at(3), 4),
        ],
        *[("b", at(2), 7), ("b", at(3.5), 7)],
        hop="h",
        metric="in_total",
    ),
)
register_case(
    "hop_outages",
    ("a", "h", at(1), at(3), 2, at(4), 3 * MICROS_PER_MINUTE),
    ("a", "h", at(5), at(5), 1, None, None),
    hop_samples=rows(
        "scraped_at reading",
        *[
            (at(minute), reading)
            for minute, reading in [*enumerate([1, 0, None, 0, 2, 0]), (1, 0)]
        ],
        shipper="a",
        hop="h",
        metric="up",
    ),
)
register_case(
    "audit_noise_report",
    (None, "é", None, 2, 56, 0.5, 0.5),
    (None, "ab", None, 1, 28, 0.25, 1.0),
    (None, "cd", None, 1, 28, 0.25, 1.0),
    raw_topic=topic_rows(
        [
            *[f'{{"kind":"Event","verb":"{verb}"}}' for verb in ("é", "é", "ab", "cd")],
            "junk",
        ]
    ),
)
register_case(
    "activity_rollup",
    (3, SUNDAY, "east", "shop", 2, 1, 1, 1, 1),
    (3, SUNDAY, "east", None, 1, 1, 1, 0, 0),
    (2, SUNDAY, "east", None, 3, 2, 1, 1, 1),
    (1, SUNDAY, None, None, 3, 2, 1, 1, 1),
    (0, None, None, None, 3, 2, 1, 1, 1),
    event_store=stored(
        "event_id namespace_name outcome approved_exec",
        *[
            ("a", "shop", "failure", False),
            ("a", "shop", None, True),
            ("b", None, "success", None),
        ],
        event_time=at(119),
    ),
)
register_case(
    "top_actors",
    (SUNDAY, "east", "z", 1, 2, 1, 2 / 12),
    *[
        (SUNDAY, "east", name, rank, 1, 0, 1 / 12)
        for rank, name in enumerate("Zabcdefgh", 2)
    ],
    event_store=stored(
        "user_name outcome stage",
        *[(name, "success", COMPLETE) for name in [*"abcdefghiZz", None]],
        *[("z", "failure", COMPLETE), ("i", "success", STARTED)],
        event_time=at(0),
    ),
)
register_case(
    "exec_sessions",
    (
        "a",
        at(0),
        at(200),
        200 * MICROS_PER_MINUTE,
        "closed",
        "kim",
        "east",
        None,
        False,
    ),
    ("b", at(1), None, None, "open", "kim", "east", None, True),
    ("c", None, at(2), None, "refused", "kim", "east", None, None),
    event_store=stored(
        "event_id stage event_end outcome approved_exec",
        *[
            ("a", STARTED, at(0), "success", True),
            ("a", "Panic", at(200), "success", False),
        ],
        *[
            ("b", STARTED, at(1), "success", True),
            ("c", COMPLETE, at(2), "failure", None),
        ],
        subresource="exec",
    ),
)
register_case(
    "exec_context",
    ("r0", "kim", 3, 1, 1, "r2"),
    ("r5", "kim", 0, 0, 0, None),
    event_store=stored(
        "event_start subresource approved_exec outcome resource_type",
        (at(20), "exec", False, "success", "pods"),
        (at(5, -1), None, None, "success", "secrets"),
        (at(5), None, None, "failure", "pods"),
        (at(20), "log", None, "success", "pods"),
        (at(35), None, None, "success", "secrets"),
        (None, "exec", False, "success", "pods"),
    ),
)
register_case(
    "rare_exec_commands",
    ("cat x", 2, 2, 1, at(0), at(0)),
    event_store=stored(
        "user_name exec_command",
        *[(name, ["sh"]) for name in "abc"],
        *[("a", ["cat", None, "x"]), ("b", ["cat x"]), ("a", []), ("a", None)],
        subresource="exec",
        event_time=at(0),
    ),
)
register_case(
    "rbac_change_then_exec",
    ("r4", "kim", "east", 2, "r2", 30 * MICROS_PER_MINUTE),
    event_store=stored(
        "event_start verb resource_type subresource stage",
        *[
            (time, "patch", "roles", None, COMPLETE)
            for time in (at(0, -1), at(0), at(30))
        ],
        (at(40), "delete", "roles", None, COMPLETE),
        *[(time, "create", "pods", "exec", STARTED) for time in (at(60), at(91))],
    ),
)
register_case(
    "first_seen_access",
    ("kim", "east", None, "pods", at(0, 1), "r1", 2),
    event_store=stored(
        "user_name namespace_name event_time",
        *[
            ("kim", "shop", at(0)),
            ("kim", None, at(0, 1)),
            ("kim", None, at(0, 1)),
            ("kim", "shop", at(MINUTES_PER_WEEK)),
        ],
        ("newcomer", "shop", at(5)),
        resource_type="pods",
    ),
)
_USER_WITH_TOKEN = {
    "username": "kim",
    "extra": {"authentication.kubernetes.io/credential-id": ["t", "t", None]},
}
register_case(
    "shared_credentials",
    ("t", at(0), 2, 2, 1, 2),
    raw_topic=topic_rows(
        event(
            audit_id,
            minute,
            user=_USER_WITH_TOKEN,
            sourceIPs=[audit_id],
            userAgent=agent,
        )
        for audit_id, minute, agent in [
            ("a", 0, "x"),
            ("b", 59, "y"),
            ("b", 59, "y"),
            ("c", 60, "x"),
            ("d", 61, "x"),
        ]
    ),
)
_RULES = rows(
    "rule_id enabled actions command_text min_requests window_minutes",
    *[
        (1, True, ["exec", "exec"], "a%b", 2, 10),
        (2, True, [], None, 1, 10),
        (3, None, None, None, 1, 10),
    ],
    rule_name="rule",
)
_RULE_TEST_EVENTS = stored(
    "event_id event_time exec_command",
    *[
        ("a", at(0), ["a%b"]),
        ("a", at(1), ["a%b"]),
        ("b", at(9), ["x", "a%b"]),
        ("c", at(10), ["a%b"]),
    ],
    ("d", at(2), ["axb"]),
    event_action="exec",
    subresource="exec",
)
register_case(
    "match_detection_rules",
    *[
        (1, f"r{index}", "rule", None, at(minute), "kim")
        for index, minute in enumerate([0, 1, 9, 10])
    ],
    event_store=_RULE_TEST_EVENTS,
    detection_rules=_RULES,
)
register_case(
    "threshold_rule_alerts",
    (1, "kim", at(0), 2, at(0), at(9)),
    event_store=_RULE_TEST_EVENTS,
    detection_rules=_RULES,
)
register_case(
    "backtest_detection_rules",
    (1, "rule", True, 1, 1, 1, 1, 0.5, 0.5),
    (2, "rule", True, 0, 0, 0, 0, None, 0.0),
    (3, "rule", None, 2, 1, 1, 1, 2 / 3, 1.0),
    event_store=_RULE_TEST_EVENTS,
    detection_rules=_RULES,
    exec_reviews=rows(
        "review_id event_id verdict",
        *[
            (1, "a", "benign"),
            (2, "a", "harmful"),
            (3, "a", "unsure"),
            (4, "b", "benign"),
        ],
        *[(5, "d", "harmful"), (6, "unknown", "harmful")],
        reviewed_at=at(0),
    ),
)
register_case(
    "grant_usage",
    ("east:a", 2, 1, 1, at(1)),
    ("east:b", 1, 1, 0, at(1)),
    ("east:idle", 0, 0, 0, None),
    event_store=stored(
        "user_roles event_time subresource",
        *[
            (["a", "a"], at(0), "exec"),
            (["a", "b"], at(1), "exec"),
            (["idle"], at(2), "attach"),
        ],
    ),
    allowlist_topic=grants(a="robin", b="robin", idle="robin"),
)
register_case(
    "self_approved_exec",
    ("r0", "east:own", "kim", False),
    ("r1", "east:own", "kim", True),
    event_store=stored(
        "user_roles",
        (["own", "nameless"],),
        (["own", "other"],),
        (["other"],),
        subresource="exec",
    ),
    allowlist_topic=grants(own="kim", other="Kim", nameless=None),
)
register_case(
    "approval_policy_comparison",
    ("east", "shop", 5, 1, 1, 1, 2),
    event_store=stored(
        "user_name user_roles",
        *[("kim", ["a"]), ("lee", ["a"]), ("kim", None), ("lee", ["b"]), (None, [])],
        subresource="exec",
        namespace_name="shop",
    ),
    allowlist_topic=grants(a="robin"),
    user_allowlist_topic=changelog_rows(
        [("shop:kim", GRANT_PAYLOAD), ("shop:lee", GRANT_PAYLOAD), ("shop:lee", None)]
    ),
)
register_case(
    "unstamped_pod_access",
    ("east", "kim", "attach", 2, 1, at(0), at(0)),
    event_store=stored(
        "subresource user_roles resource_name outcome",
        *[
            ("attach", None, "p", "success"),
            ("attach", ["b"], None, "success"),
            ("attach", ["a"], "q", "success"),
        ],
        *[("portforward", [], "p", "failure"), ("exec", [], "p", "success")],
        namespace_name="shop",
        event_time=at(0),
    ),
    allowlist_topic=grants(a="robin"),
)
register_case(
    "least_privilege_profile",
    ("east", "kim", None, "pods", ["get", "list"], 2, None),
    ("east", "kim", None, "pods/exec", ["create"], 1, None),
    event_store=stored(
        "verb subresource authz_decision",
        *[
            ("list", "", "allow"),
            ("get", None, "allow"),
            ("create", "exec", "allow"),
            ("delete", None, "forbid"),
        ],
        resource_type="pods",
    ),
)
_RBAC_REASON = (
    'RBAC: allowed by RoleBinding "ops/shop" of ClusterRole "edit" to Group "ops"'
)
register_case(
    "rbac_binding_usage",
    ("east", "RoleBinding", "ops/shop", "ClusterRole", "edit", 2, 1, 1),
    raw_topic=topic_rows(
        event(
            audit_id,
            annotations={"authorization.k8s.io/reason": reason},
            objectRef={"subresource": subresource},
        )
        for audit_id, reason, subresource in [("a", _RBAC_REASON, "exec")] * 2
        + [("b", _RBAC_REASON, ""), ("c", f" {_RBAC_REASON}", "")]
    ),
)
register_case(
    "impersonation_usage",
    ("east", "kim", "admin", 2, 1, 1, at(0), at(3)),
    raw_topic=topic_rows(
        [
            *[event("a", impersonatedUser={"username": "admin"})] * 2,
            event(
                "b",
                3,
                impersonatedUser={"username": "admin"},
                objectRef=...,
                responseStatus={"code": 403},
            ),
            event("c", 9),
        ]
    ),
)
register_case(
    "mine_role_candidates",
    ("pods:a,pods:b", 2, 3, 0.75),
    *[
        (itemset, len(itemset.split(",")), 2, 0.5)
        for itemset in ("pods:a,pods:c", "pods:b,pods:c", "pods:a,pods:b,pods:c")
    ],
    event_store=stored(
        "user_name event_action",
        *[(user, action) for user in ("abc", "abcd", "aab", "d") for action in user],
        authz_decision="allow",
        resource_type="pods",
    ),
)
register_case(
    "request_rate_anomalies",
    ("kim", at(7 * 60), 8, 1.5, 0.5, 6.5),
    event_store=stored(
        "user_name event_time",
        *[
            ("kim", at(60 * hour))
            for hour, count in enumerate([1, 1, 1, 1, 2, 2, 7, 8])
            for _ in range(count)
        ],
        *[
            ("lee", at(60 * hour))
            for hour, count in enumerate([1, 1, 1, 1, 1, 1, 30])
            for _ in range(count)
        ],
    ),
)
register_case(
    "action_sequence_surprise",
    ("kim", MONDAY, 2, (math.log2(3 / 2) + 2) / 2, 2.0),
    event_store=stored(
        "event_start event_action",
        *zip(map(at, [0, 1, 2, 3, 120, 121]), "ababaa", strict=True),
        resource_type="pods",
    ),
)
register_case(
    "stream_allowlist_state",
    ("a", True, 2, at(2), 2, 1),
    ("b", False, 4, at(4), 0, 1),
    allowlist_topic=changelog_rows(
        [
            ("a", GRANT_PAYLOAD),
            ("a", None),
            ("a", "null"),
            ("a", ""),
            ("b", None),
            ("c", "{"),
        ]
    ),
)
register_case(
    "stream_enrich_as_arrived",
    *[
        (0, offset, "kim", approved)
        for offset, approved in enumerate([False, True, True, False])
    ],
    raw_topic=topic_rows([event("a")] * 4),
    allowlist_topic=changelog_rows(
        [("east:everyone", value) for value in (GRANT_PAYLOAD, "{", None)],
        first_offset=1,
    ),
)
register_case(
    "stream_unapproved_exec_alerts",
    ("a", None, None, None, None, "ls -l"),
    ecs_topic=topic_rows(
        document(
            audit_id,
            audit__subresource="exec",
            audit__approved_exec=approved,
            audit__exec_command=["ls", None, "-l"],
        )
        for audit_id, approved in [
            ("a", False),
            ("a", True),
            ("a", False),
            ("b", None),
            ("c", True),
        ]
    ),
)
register_case(
    "stream_window_counts",
    (at(0), None, "unknown", 2, 1),
    (at(60), None, "unknown", 1, 0),
    ecs_topic=topic_rows(
        [
            *[
                document(audit_id, time=iso_timestamp_at(minute))
                for audit_id, minute in [("a", 0), ("a", 59), ("b", 1), ("a", 60)]
            ],
            document("a", time=iso_timestamp_at(0), audit__subresource="exec"),
            document("untimed"),
        ]
    ),
)
register_case(
    "stream_open_requests",
    ("b", at(5), "kim", "east", "exec"),
    raw_topic=topic_rows(
        [
            event("a", stage="Panic"),
            event("a"),
            event("b", 9),
            event("b", 5),
            event("c", stage="S"),
        ]
    ),
)
register_case(
    "stream_user_sessions",
    ("kim", at(0), at(60), 3, 1, 0),
    ("kim", at(90, 1), at(90, 1), 1, 0, 1),
    event_store=stored(
        "event_time outcome subresource",
        *[
            (at(60), "failure", None),
            (at(0), None, None),
            (at(90, 1), None, "exec"),
            (at(30), None, None),
        ],
        (None, None, None),
    ),
)
register_case(
    "stream_new_sources",
    ("kim", "new", True, at(1), at(5)),
    ("lee", "old", False, at(2), at(2)),
    ecs_topic=topic_rows(
        document(
            "a", user__name=user, source__ip=source_ip, time=iso_timestamp_at(minute)
        )
        for user, source_ip, minute in [
            ("kim", "old", 0),
            ("kim", "new", 5),
            ("kim", "new", 1),
            ("lee", "old", 2),
        ]
    ),
    event_store=stored("source_ip", ("old",)),
)
