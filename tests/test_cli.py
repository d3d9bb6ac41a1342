import json
from datetime import datetime, timedelta

import pytest

from cinefold.cli import main
from cinefold.jobs import JOBS
from cinefold.retry import RetryPolicy
from cinefold.settings import SyncSettings
from cinefold.sinks.delivery import HttpSender
from cinefold.sinks.index_store import IndexStore
from cinefold.sources.database import Database

FOLDERS = {"source": "/tables", "index": "/sync/index", "state": "/sync/state"}


def test_settings_from_json():
    # The URLs and credentials are dummy values.
    database_config = {
        "url": "jdbc:postgresql://db.invalid/films",
        "user": "etl",
        "password": "secret",
    }
    sender_config = {
        "url": "http://search.invalid:9200",
        "user": "etl",
        "password": "secret",
    }
    settings = SyncSettings.from_mapping(
        {
            **FOLDERS,
            "source": {**database_config, "retry": {"attempts": 3}},
            "sender": sender_config,
            "lookback": 90,
            "start_at": {"person": "2021-02-01 10:00:00"},
        }
    )
    assert settings.source == Database(**database_config, retry=RetryPolicy(attempts=3))
    assert settings.sender == HttpSender(**sender_config)
    assert (settings.lookback, settings.poll_interval) == (
        timedelta(seconds=90),
        timedelta(seconds=1),
    )
    assert settings.start_at == {"person": datetime(2021, 2, 1, 10)}
    assert "secret" not in repr(settings)


@pytest.mark.parametrize(
    "wrong",
    [
        {"source": ""},
        {"state": "/sync/index/"},
        {"state": "/sync/index/cursors"},
        {"indexes": []},
        {"indexes": ["films"]},
        {"lookback": -1},
        {"lookback": "2 hours"},
        {"poll_interval": 0},
        {"page_size": 0},
        {"start_at": {"films": "2021-02-01 10:00:00"}},
        {"start_at": {"person": "yesterday"}},
        {"look_back": 1},
        {"source": {"url": "postgresql://db.invalid"}},
        {"source": {"url": "jdbc:derby:films", "schema": "content; --"}},
        {"source": {"url": "jdbc:derby:films", "connections": 0}},
        {"source": {"url": "jdbc:derby:films", "retry": {"attempts": 0}}},
        {"sender": {"url": "search.invalid:9200"}},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        SyncSettings.from_mapping({**FOLDERS, **wrong})


def test_sync_then_compact(spark, small, tmp_path, capsys):
    index_path = str(tmp_path / "index")
    settings_path = tmp_path / "settings.json"
    settings = {
        "source": small,
        "index": index_path,
        "state": f"{tmp_path}/state",
        "indexes": ["genres"],
    }
    settings_path.write_text(json.dumps(settings))
    main(["sync", str(settings_path)])
    main(["compact", str(settings_path)])
    assert capsys.readouterr().out.split() == [f"{index_path}/era=0/span=0/batch=1"]
    assert IndexStore(spark, index_path).documents().count() == 3


def test_run_writes_job_output(spark, small, work):
    main(["run", "affected_films", small, "--output", work])
    assert sorted(row.id for row in spark.read.parquet(work).collect()) == [
        "f1",
        "f2",
        "f6",
    ]


def test_every_job_is_listed_with_a_summary(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("argv", "message"),
    [
        (["sync", "/nowhere.json"], "No such file"),
        (
            ["run", "affected_films", "/tables", "--work", "/sync"],
            "takes no work option",
        ),
    ],
)
def test_invalid_arguments_fail_fast(capsys, argv, message):
    with pytest.raises(SystemExit):
        main(argv)
    assert message in capsys.readouterr().err
