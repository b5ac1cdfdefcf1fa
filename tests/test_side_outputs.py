"""Side outputs of the ingest jobs against DuckDB: rejected files, quarantined records and
messages, races skipped for having no samples."""

import os

import pytest

from neurolap.operators.timeline import skipped_races
from neurolap.plans.bus_sql import _is_object, _valid_doc
from neurolap.sources.bus import unparsable_messages
from neurolap.sources.raw_files import rejected_raw_files
from neurolap.sources.tables import read_table
from tests.reference import differences


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_rejected_raw_files(spark, folder):
    sql = f"""
    WITH lines AS (
        SELECT path, line_no, {_valid_doc('line')} AS doc, string_split(path, '/') AS parts FROM raw_lines
    )
    SELECT path, parts[len(parts) - 1] AS session_id,
           CASE WHEN regexp_matches(parts[len(parts)], '^player_[0-9]+_eeg\\.jsonl$') THEN 'eeg'
                WHEN parts[len(parts)] = 'game_events.jsonl' THEN 'events' END AS kind,
           min(line_no) AS first_bad_line
    FROM lines WHERE NOT {_is_object()} GROUP BY ALL"""
    assert not differences(rejected_raw_files(read_table(spark, folder, "raw_lines")), folder, sql)


def test_unparsable_bus_messages(spark, folder):
    sql = f"""
    SELECT rig_id, seq, recv_ms, channel, payload
    FROM (SELECT DISTINCT rig_id, seq, recv_ms, channel, payload FROM bus_log)
    WHERE NOT {_is_object(_valid_doc())}"""
    assert not differences(unparsable_messages(read_table(spark, folder, "bus_log")), folder, sql)


def test_races_skipped_for_no_samples(spark, folder):
    sql = """
    SELECT DISTINCT session_id FROM race_events
    WHERE session_id NOT IN (SELECT session_id FROM eeg_samples)"""
    got = skipped_races(read_table(spark, folder, "eeg_samples"), read_table(spark, folder, "race_events"))
    assert not differences(got, folder, sql)
