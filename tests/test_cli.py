from __future__ import annotations

import json

import pytest

from auditweir import schemas
from auditweir.cli import COMMANDS, main
from auditweir.queries import catalog
from tests.builders import GRANT_PAYLOAD, add_parquet_file, changelog_rows, exec_event


def read_json_lines(directory) -> list[dict]:
    return [
        json.loads(line)
        for part in directory.glob("part-*")
        for line in part.read_text().splitlines()
    ]


def test_end_to_end_from_text_log_to_hunt_and_export(spark, tmp_path, capsys):
    events = [
        exec_event(cluster=...),
        exec_event(cluster=...),
        exec_event(auditID="req-2"),
    ]
    (tmp_path / "audit-log").mkdir()
    (tmp_path / "audit-log" / "audit-1.log").write_text(
        "\n".join([*map(json.dumps, events), "not JSON"]) + "\n"
    )
    add_parquet_file(
        tmp_path / "allowlist",
        changelog_rows([("lab:everyone", GRANT_PAYLOAD)]),
        schemas.CHANGELOG,
    )

    def make_path_args(*names: str) -> list[str]:
        return [f"--{name}={tmp_path / name}" for name in names]

    path_args = make_path_args(
        "audit-log", "raw-topic", "ecs-topic", "store", "progress", "allowlist"
    )
    main(
        [
            "run-all",
            *path_args,
            "--log-format=text",
            "--default-cluster=lab",
            "--ingested",
        ]
    )
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [tuple(report.values()) for report in reports] == [
        ("ship", 1, 4, 1, 0, 4, 4),
        ("transform", 1, 4, 1, 0, 3, 3),
        ("load", 1, 3, 0, 0, 3, 2),
    ]
    main(["metrics", f"--progress={tmp_path / 'progress' / 'transform'}"])
    assert "transform" in capsys.readouterr().out

    main(
        [
            "hunt",
            *make_path_args("raw-topic", "allowlist", "output"),
            "--default-cluster=lab",
            "--output-format=json",
        ]
    )
    assert [row["row_id"] for row in read_json_lines(tmp_path / "output")] == [
        "req-2:ResponseStarted"
    ]

    main(["export-store", *make_path_args("store", "target")])
    approvals = {
        doc["event"]["id"]: doc["k8s"]["audit"]["approved_exec"]
        for doc in read_json_lines(tmp_path / "target")
    }
    assert approvals == {"req-1": True, "req-2": False}
    assert all(
        doc["event"]["ingested"].endswith("Z")
        for doc in read_json_lines(tmp_path / "target")
    )

    main(
        [
            "export-bulk",
            *make_path_args("store"),
            "--index=audit",
            f"--target={tmp_path / 'bulk'}",
        ]
    )
    bulk = read_json_lines(tmp_path / "bulk")
    assert len(bulk) == 4
    assert bulk[::2] == [
        {"index": {"_index": "audit", "_id": doc["k8s"]["audit"]["row_id"]}}
        for doc in bulk[1::2]
    ]


def test_query_command_runs_catalog_job_by_name(spark, data_dir, capsys):
    main(["query", "--name=hop_metrics", f"--tables={data_dir}"])
    assert "ecs_topic" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no job called"):
        main(["query", "--name=nothing", f"--tables={data_dir}"])


def test_list_command_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"auditweir {command}" in capsys.readouterr().out
