"""Test subscriptions and deliveries against a replay of random actions, many with tied timestamps."""

import random
from unittest import mock

import pytest

from sensorloom.operators import live_feed
from sensorloom.scratch import get_scratch_dir
from sensorloom.sources.folders import Folder
from sensorloom.sources.parquet import ParquetSource
from sensorloom.streaming.live_feed import start_fanout
from sensorloom.tables import DOMAIN_EVENTS, EVENT_BUFFER, USER_ACTIONS, VIEWER_STINTS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    frame,
    write_landing_file,
    timestamp_at,
    sorted_tuples,
)


def random_actions():
    rng = random.Random(7)
    action_types = (
        ["connect"] * 2 + ["disconnect", "unsubscribe", "Subscribe"] + ["subscribe"] * 4
    )
    return [
        {
            "action_id": action_id,
            "acted_at": timestamp_at(300 * rng.randrange(30)),
            "action_type": rng.choice(action_types),
            "connection_id": rng.choice(["busy"] * 8 + [None, *"abcdefghijklmno"]),
            "device_id": rng.choice([None, "x", "x", "X", "y"]),
        }
        for action_id in rng.sample(range(-1000, 1000), 500)
    ]


def replay_actions(actions, as_of):
    open_connections, subscribed_at = set(), {}
    for action in sorted(
        actions, key=lambda action: (action["acted_at"], action["action_id"])
    ):
        connection_id, action_type = action["connection_id"], action["action_type"]
        subscription_key = (connection_id, action["device_id"])
        if connection_id is None or action["acted_at"] > as_of:
            continue
        if action_type == "connect":
            open_connections.add(connection_id)
        elif action_type == "disconnect":
            open_connections.discard(connection_id)
            subscribed_at = {
                key: ts for key, ts in subscribed_at.items() if key[0] != connection_id
            }
        elif action_type == "subscribe" and action["device_id"] is not None:
            subscribed_at.setdefault(subscription_key, action["acted_at"])
        elif action_type == "unsubscribe":
            subscribed_at.pop(subscription_key, None)
    return open_connections, subscribed_at


def test_active_subscriptions(spark):
    actions = random_actions()
    actions_df = frame(spark, USER_ACTIONS, actions + actions[::4])
    open_connections, subscribed_at = replay_actions(actions, timestamp_at(10**6))
    subscriptions_df = live_feed.get_active_subscriptions(actions_df)
    expected = sorted(
        (*key, ts, key[0] in open_connections) for key, ts in subscribed_at.items()
    )
    assert sorted_tuples(subscriptions_df, *subscriptions_df.columns) == expected
    assert live_feed.count_open_connections(actions_df) == len(open_connections)


@pytest.mark.parametrize("split", [False, True])
def test_deliveries(spark, request, split):
    if split:
        request.getfixturevalue("hot_keys")
    actions = random_actions()
    timestamps = [
        timestamp_at(seconds) for seconds in (-(10**9), *range(0, 9000, 150), 10**9)
    ]
    events = [
        {"event_seq": 10 * i + offset, "event_ts": ts, "device_id": device}
        for i, ts in enumerate(timestamps)
        for offset, device in enumerate(["x", "y", None])
    ]
    expected = []
    for event in events:
        open_connections, subscribed_at = replay_actions(actions, event["event_ts"])
        expected += [
            (event["event_seq"], conn)
            for conn in sorted(open_connections)
            if (conn, event["device_id"]) in subscribed_at
        ]

    intervals_df = live_feed.with_subscription_intervals(
        frame(spark, USER_ACTIONS, actions + actions[::4])
    )
    deliveries_df = live_feed.deliveries(
        frame(spark, EVENT_BUFFER, events), intervals_df, timestamps[0], timestamps[-1]
    )
    assert sorted_tuples(deliveries_df, "event_seq", "connection_id") == expected


def test_stored_intervals_handle_incremental_and_late_actions(
    spark, warehouse, topics, tmp_path
):
    actions = sorted(random_actions(), key=lambda action: action["acted_at"])
    on_time = [action for i, action in enumerate(actions) if i % 10 != 5]
    event_stream, action_stream = (
        ParquetSource(str(tmp_path / table.name)).stream(spark, table)
        for table in (DOMAIN_EVENTS, USER_ACTIONS)
    )
    for batch in (
        on_time[: len(on_time) // 2],
        on_time[len(on_time) // 2 - 3 :],
        actions[5::10],
    ):
        write_landing_file(
            tmp_path / USER_ACTIONS.name, make_arrow_table(USER_ACTIONS, batch)
        )
        start_fanout(event_stream, action_stream, topics, warehouse).awaitTermination()
    assert_same_rows(
        warehouse.read(VIEWER_STINTS),
        live_feed.with_subscription_intervals(frame(spark, USER_ACTIONS, actions)),
    )


def single_viewer_actions():
    return [
        {
            "action_id": i,
            "acted_at": timestamp_at(0),
            "action_type": action_type,
            "connection_id": "c",
            "device_id": "x",
        }
        for i, action_type in enumerate(("connect", "subscribe"))
    ]


def widely_spaced_events():
    return [
        {
            "event_seq": seq,
            "event_ts": timestamp_at(seq),
            "event_data": f'{{"device_id": "x", "log_id": {seq}}}',
        }
        for seq in (1, 10**8)
    ]


def test_event_data_is_not_exploded_per_time_bucket_size(spark, capsys):
    events = [{**event, "device_id": "x"} for event in widely_spaced_events()]
    events.append({**events[0], "event_seq": None})
    intervals_df = live_feed.with_subscription_intervals(
        frame(spark, USER_ACTIONS, single_viewer_actions())
    )
    deliveries_df = live_feed.deliveries(
        frame(spark, EVENT_BUFFER, events),
        intervals_df,
        timestamp_at(1),
        timestamp_at(10**8),
    )
    deliveries_df.explain("formatted")
    generate_nodes = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Generate" in node
    ]
    assert generate_nodes and not any("event_data" in node for node in generate_nodes)
    assert_same_rows(deliveries_df, make_arrow_table(EVENT_BUFFER, events))


def test_fanout_does_not_checkpoint_event_data(spark, warehouse, topics, tmp_path):
    streams = []
    for table, rows in (
        (DOMAIN_EVENTS, 2 * widely_spaced_events()),
        (USER_ACTIONS, single_viewer_actions()),
    ):
        write_landing_file(tmp_path / table.name, make_arrow_table(table, rows))
        streams.append(ParquetSource(str(tmp_path / table.name)).stream(spark, table))
    df_class = type(streams[0])
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        start_fanout(*streams, topics, warehouse).awaitTermination()
    assert checkpoint_spy.called and not any(
        "event_data" in call.args[0].columns for call in checkpoint_spy.call_args_list
    )
    delivered = sorted_tuples(
        live_feed.deliveries_from_records(topics.read(spark)), "event_seq", "event_data"
    )
    assert delivered == [
        (event["event_seq"], event["event_data"]) for event in widely_spaced_events()
    ]
    assert not list(Folder(spark, get_scratch_dir(spark)).names("temporary-*"))
