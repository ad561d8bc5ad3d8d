from __future__ import annotations

import ipaddress
import random
from datetime import date, datetime, timezone
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql.functions import col

from auditweir.functions import ecs
from auditweir.functions.addresses import is_internal
from auditweir.functions.times import (
    HOUR,
    floor_time,
    format_time,
    parse_time,
    utc_date,
)
from tests.builders import make_df
from tests.support import collect_tuples


def apply(spark, function, texts) -> dict:
    df = make_df(spark, [{"text": text} for text in texts], "text string")
    return dict(
        collect_tuples(df.select("text", function(col("text")).alias("result")))
    )


def test_timestamp_text_truncates_to_milliseconds(spark):
    expected = {
        "2026-03-27T15:44:55.620999Z": "2026-03-27T15:44:55.620Z",
        "2026-12-31T23:59:59.999999999999Z": "2026-12-31T23:59:59.999Z",
        "2026-03-27T15:44:55.1Z": "2026-03-27T15:44:55.100Z",
        "2026-03-27T15:44:50.000001Z": "2026-03-27T15:44:50.000Z",
        "2026-03-27T01:00:00.5+02:00": "2026-03-26T23:00:00.500Z",
        "2026-03-27t15:44:55.25z": "2026-03-27T15:44:55.250Z",
        "2026-03-08T02:30:00.5Z": "2026-03-08T02:30:00.500Z",
        "1969-12-31T23:59:59.9999Z": "1969-12-31T23:59:59.999Z",
        "0001-01-01T00:00:00.0Z": "0001-01-01T00:00:00.000Z",
        "2016-12-31T23:59:60.500Z": "2016-12-31T23:59:59.999Z",
        "2016-12-31t15:59:60.5-08:00": "2016-12-31T23:59:59.999Z",
        "2026-03-27T15:44:60.5Z": None,
        "2026-03-27T15:44:55.25+19:00": "2026-03-26T20:44:55.250Z",
        "2026-03-27T00:00:00.25-23:59": "2026-03-27T23:59:00.250Z",
        "2026-03-27T15:44:55.25+24:00": None,
        "2026-03-27T15:44:55Z": "2026-03-27T15:44:55Z",
        "2026-02-30T00:00:00.5Z": None,
        "2026-03-27T15:44:55.5": None,
        "1.2.3": None,
        "unset": "unset",
        "": "",
        None: None,
    }
    assert apply(spark, ecs.timestamp_text, expected) == expected
    assert apply(spark, ecs.timestamp_text, expected.values()) == {
        text: text for text in expected.values()
    }


def test_parse_time_returns_null_for_non_rfc_3339_input(spark):
    invalid_timestamps = [
        "2026-03-27",
        "2026-03-27 15:44:55Z",
        "2026-03-27T15:44Z",
        " 2026-03-27T15:44:55Z",
        "2026-03-27T15:44:55Z\n",
        "2026-03-27T24:00:00Z",
        "2026-03-27T15:44:55+0200",
        "2026-03-27T15:44:55.Z",
        "2026-3-27T15:44:55Z",
        "now",
    ]
    assert set(apply(spark, parse_time, invalid_timestamps).values()) == {None}


def test_dates_and_windows_use_utc(spark):
    post_epoch = "2026-03-27T00:10:00.000001Z"
    pre_epoch = "1969-12-31T23:59:59.5Z"
    assert apply(
        spark, lambda text: utc_date(parse_time(text)), [post_epoch, pre_epoch]
    ) == {
        post_epoch: date(2026, 3, 27),
        pre_epoch: date(1969, 12, 31),
    }
    assert apply(
        spark, lambda text: floor_time(parse_time(text), HOUR), [post_epoch, pre_epoch]
    ) == {
        post_epoch: datetime(2026, 3, 27, tzinfo=timezone.utc),
        pre_epoch: datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    }
    assert apply(
        spark, lambda text: format_time(parse_time(text), 6), [post_epoch]
    ) == {post_epoch: post_epoch}


def test_exec_command_edge_cases(spark):
    expected = {
        "/p?command=%2Fbin%2Fsh&tty=true&command=-c": ["/bin/sh", "-c"],
        "/p?command=&command": ["", ""],
        "/p?command=a+b%2Bc": ["a b+c"],
        "/p?command=100%&command=%zz%2F": ["100%", "%zz/"],
        "/p?command=%252F": ["%2F"],
        "/p?%63ommand=k&%43ommand=no": ["k"],
        "/p?command=a=b;command=c#command=z": ["a=b;command=c"],
        "/p#x?command=a": [],
        "/p?xcommand=1&Command=2&commands=3": [],
        "/p&command=a": [],
        None: [],
    }
    assert apply(spark, ecs.exec_command, expected) == expected


def test_exec_command_matches_urllib(spark):
    tokens = "&command= &command= command %63omman%64 & = ? # + % %2 %25 %26 %-1 a é %0A".split()
    tokens += "%C3 %a9 %E2%82 %AC %F0%9F %98%80 %ED %A0 %C0 %FF".split() + [
        "\t",
        "\n",
        "\u2028",
    ]
    rng = random.Random(0)
    uris = [
        "/p?" + "".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(20_000)
    ]
    for uri, command in apply(spark, ecs.exec_command, uris).items():
        query_params = parse_qsl(urlsplit(uri).query, keep_blank_values=True)
        assert command == [
            value for name, value in query_params if name == "command"
        ], uri


def test_is_internal_matches_ipaddress_module(spark):
    internal_cidrs = [
        "10.0.0.0/8",
        "172.16.0.0/12",
        "192.168.0.0/16",
        "127.0.0.0/8",
        "::1/128",
        "fc00::/7",
    ]

    def reference_is_internal(text: str) -> bool:
        try:
            return "%" not in text and any(
                ipaddress.ip_address(text) in ipaddress.ip_network(cidr)
                for cidr in internal_cidrs
            )
        except ValueError:
            return False

    rng = random.Random(0)
    octets = [
        "10",
        "127",
        "172",
        "192",
        "168",
        "15",
        "16",
        "31",
        "32",
        "0",
        "00",
        "010",
        "255",
        "256",
        "",
    ]
    hextets = ["", "", "0", "0", "0", "0000", "00000", "1", "0001", "ffff", "g"]
    addresses = [
        ".".join(rng.choices(octets, k=rng.choice([3, 4, 4, 4, 5])))
        for _ in range(5000)
    ]
    for _ in range(20_000):
        first = rng.choice(["", "0", "fc00", "FDff", "fe00", "fc", "0fc0"])
        last = rng.choice([*hextets, "0.0.0.1", "10.0.0.1", "1.2.3.04"])
        addresses.append(
            ":".join([first, *rng.choices(hextets, k=rng.randrange(8)), last])
        )
    addresses += [
        "10.0.0.1\n",
        " 10.0.0.1",
        "10.0.0.1:80",
        "fd00::1%eth0",
        "[::1]",
        "0:0:0:0:0:0:0:1",
        "::ffff:10.0.0.1",
    ]
    assert apply(spark, is_internal, addresses) == {
        text: reference_is_internal(text) for text in addresses
    }
