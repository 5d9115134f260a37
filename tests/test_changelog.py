"""Test the set-based ChangeLog against a sequential reference implementation."""

import itertools
import random

import pytest

from rollbook.operators.changelog import ChangeLog
from tests.support import bag, create_df, largest_task_share

CHANGE_LOG = ChangeLog(
    key="key", change_id="id", time="time", kind="kind", updatable=("level",)
)
TABLE_SCHEMA = "key long, fixed long, level long"
CHANGES_SCHEMA = f"id long, time long, kind string, {TABLE_SCHEMA}"
CHANGE_TYPES = ["insert", "update", "replace", "delete"]


def replay_changes(table, changes):
    """Apply changes sequentially and return the final rows and the audit trail."""
    rows = {key: tuple(values) for key, *values in table}
    audit_trail = []
    for change_id, _, change_type, key, fixed, level in sorted(
        set(changes), key=lambda change: (change[1], change[0])
    ):
        if key is None or change_type not in CHANGE_TYPES:
            audit_trail.append((change_id, key, "invalid", None, None, None))
            continue
        outcome = "applied"
        if change_type == "insert" and key in rows:
            outcome = "duplicate_key"
        elif change_type in ("update", "delete") and key not in rows:
            outcome = "not_found"
        elif change_type == "delete":
            del rows[key]
        else:
            rows[key] = (rows[key][0] if change_type == "update" else fixed, level)
        audit_trail.append(
            (change_id, key, outcome, key in rows, *rows.get(key, (None, None)))
        )
    return [(key, *values) for key, values in rows.items()], audit_trail


def generate_change_log(seed, weights, num_changes=900):
    """Generate a base table and a change log with hot keys (0 and 1), timestamp ties, nulls and duplicates."""
    rng = random.Random(seed)
    changes = [
        (
            change_id,
            rng.randrange(num_changes // 4),
            rng.choices([*CHANGE_TYPES, "UPDATE", None], [*weights, 1, 1])[0],
            rng.choice([0, 0, 1, 1, rng.choice([None, *range(2, 30)])]),
            rng.choice([None, change_id, change_id]),
            rng.choice([None, change_id, change_id]),
        )
        for change_id in range(num_changes)
    ]
    return [(key, -1, -1) for key in range(0, 40, 2)], changes + rng.choices(
        changes, k=50
    )


def build_version_history(table, changes, audit_trail):
    """Build SCD Type 2 history: each applied change closes the key's current version, and non-deletes open a new one."""
    change_times = {change[0]: change[1] for change in changes}
    current_versions = {row[0]: (*row, None, None) for row in table}
    closed_versions = []
    for change_id, key, outcome, is_present, *values in audit_trail:
        if outcome == "applied":
            if key in current_versions:
                closed_versions.append(
                    (*current_versions.pop(key), change_times[change_id])
                )
            if is_present:
                current_versions[key] = (
                    key,
                    *values,
                    change_id,
                    change_times[change_id],
                )
    return closed_versions + [(*version, None) for version in current_versions.values()]


def assert_matches_sequential_replay(spark, table, changes):
    final_rows, audit_trail = replay_changes(table, changes)
    history = build_version_history(table, changes, audit_trail)
    assert bag(
        CHANGE_LOG.history(
            create_df(spark, table, TABLE_SCHEMA),
            create_df(spark, changes, CHANGES_SCHEMA),
        )
    ) == bag(history)
    assert bag(
        CHANGE_LOG.apply(
            create_df(spark, table, TABLE_SCHEMA),
            create_df(spark, changes, CHANGES_SCHEMA),
        )
    ) == bag(final_rows)
    assert bag(
        CHANGE_LOG.trail(
            create_df(spark, table, TABLE_SCHEMA),
            create_df(spark, changes, CHANGES_SCHEMA),
        )
    ) == bag(audit_trail)


def test_all_four_change_sequences_on_existing_and_missing_keys(spark):
    sequences = list(itertools.product(CHANGE_TYPES, repeat=4)) * 2
    changes = [
        (4 * key + step, step, change_type, key, step, step)
        for key, sequence in enumerate(sequences)
        for step, change_type in enumerate(sequence)
    ]
    assert_matches_sequential_replay(
        spark, [(key, -1, -1) for key in range(len(sequences) // 2)], changes
    )


@pytest.mark.parametrize(
    "weights",
    [
        (25, 25, 25, 25),
        (1, 300, 0, 1),
        (100, 2, 0, 1),
        (0, 100, 0, 0),
        (50, 50, 0, 0),
        (1, 5, 1, 100),
    ],
    ids=[
        "mixed",
        "mostly updates",
        "mostly inserts",
        "only updates",
        "no resets",
        "mostly deletes",
    ],
)
def test_state_propagates_across_hot_key_partitions(spark, as_if_large, weights):
    assert_matches_sequential_replay(spark, *generate_change_log(sum(weights), weights))


@pytest.mark.parametrize(
    "report", [CHANGE_LOG.trail, CHANGE_LOG.history], ids=["trail", "history"]
)
def test_hot_key_changes_are_distributed_across_tasks(spark, as_if_large, report):
    changes_df = create_df(
        spark, [(i, 0, "update", 0, None, i) for i in range(2000)], CHANGES_SCHEMA
    )
    assert (
        largest_task_share(
            report(create_df(spark, [(0, 0, 0)], TABLE_SCHEMA), changes_df)
        )
        < 1 / 3
    )


def test_compacted_log_handles_late_arriving_changes(spark):
    table, changes = generate_change_log(5, (40, 40, 5, 15))
    compacted_df = CHANGE_LOG.compact(
        create_df(spark, changes[:800], CHANGES_SCHEMA).where(CHANGE_LOG.is_valid())
    )
    assert compacted_df.count() < 200
    combined_df = compacted_df.unionByName(
        create_df(spark, changes[800:], CHANGES_SCHEMA)
    )
    assert bag(
        CHANGE_LOG.apply(create_df(spark, table, TABLE_SCHEMA), combined_df)
    ) == bag(replay_changes(table, changes)[0])


def test_change_with_null_id_or_timestamp_is_invalid(spark):
    changes_df = create_df(
        spark,
        [(None, 1, "delete", 0, None, None), (1, None, "delete", 0, None, None)],
        CHANGES_SCHEMA,
    )
    assert bag(CHANGE_LOG.invalid(changes_df)) == bag(changes_df)
    assert CHANGE_LOG.apply(
        create_df(spark, [(0, 0, 0)], TABLE_SCHEMA), changes_df
    ).collect() == [(0, 0, 0)]
