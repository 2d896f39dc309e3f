"""Test that filtering by an ID set is exact and does not shuffle the filtered DataFrame."""

import pytest

from tests.support import create_df, collect_sorted_rows, sort_rows
from wardstar.operators import relational

MEMBERS = [-(2**63), -513, -512, -1, 0, 63, 64, 511, 512, 10**12 + 7, 2**63 - 1]
NON_MEMBERS = [
    None,
    1 - 2**63,
    -514,
    -511,
    -2,
    1,
    62,
    65,
    510,
    513,
    1024,
    10**12 + 71,
    2**63 - 2,
]


@pytest.mark.parametrize("blocks", [0, 100], ids=["joined", "broadcast"])
@pytest.mark.parametrize("members", [MEMBERS, []], ids=["some", "none"])
def test_id_set_membership_is_exact(spark, monkeypatch, members, blocks):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BLOCKS", blocks)
    rows = [(key,) for key in [*MEMBERS, *NON_MEMBERS] * 2]
    id_set = relational.IdSet.of(
        create_df(spark, "key bigint", [(key,) for key in [*members, *members, None]]),
        "key",
    )
    df = create_df(spark, "key bigint", rows)
    assert collect_sorted_rows(id_set.matching(df)) == sort_rows(
        row for row in rows if row[0] in members
    )
    assert collect_sorted_rows(id_set.not_matching(df)) == sort_rows(
        row for row in rows if row[0] not in members
    )
    assert collect_sorted_rows(id_set.marked(df, "held")) == sort_rows(
        (key, key in members or None) for (key,) in rows
    )


def test_filter_by_batch_ids_does_not_shuffle_filtered_rows(strained, capsys):
    filtered_df = relational.filter_by_batch_ids(
        strained.range(3000), strained.range(0, 6000, 3), "id"
    )
    filtered_df.explain()
    assert "hashpartitioning(id" not in capsys.readouterr().out
    assert collect_sorted_rows(filtered_df) == [(n,) for n in range(0, 3000, 3)]
