"""Players split by spelling, merged in a stored warehouse."""

from collections import Counter, defaultdict
from unicodedata import normalize

import pytest

from pitchmart.operators import Warehouse
from pitchmart.plans import players
from pitchmart.plans.build import stored_build


def plain(text):
    return None if text is None else " ".join(normalize("NFKC", text).split()).casefold()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_merged_players_against_a_plain_version(spark, data_root, tables):
    wh = Warehouse.fresh(spark, "test_players")
    stored_build(spark, f"{data_root}/{tables}", wh)
    events = wh.read("raw_pitching_event").collect()
    before = {r.pitching_id: r for r in wh.read("fact_pitching").collect()}
    expected, key_of = set(), {}
    for role, (table, key, columns, event_columns) in players.ROLES.items():
        pitches, groups = Counter(tuple(e[c] for c in event_columns) for e in events), defaultdict(list)
        for row in wh.read(table).collect():
            owner, name, hand, team = values = tuple(row[c] for c in columns)
            alone = owner is None or name is None
            groups[values if alone else (owner, plain(name), hand, plain(team), "player")].append((values, row[key]))
        for rows in groups.values():
            _, player_key = min(rows, key=lambda r: (-pitches[r[0]], r[0][1] or "", r[0][3] or ""))
            for values, _ in rows:
                expected.add((role, *values, pitches[values], player_key))
                key_of[role, values] = player_key
    report = players.unify_players(wh).drop("own_key").collect()
    assert len(report) == len(expected) and {tuple(r) for r in report} == expected
    assert len({(r.role, r.player_key) for r in report}) < len(report)

    after = {r.pitching_id: r for r in wh.read("fact_pitching").collect()}
    assert after.keys() == before.keys()
    for e in events:
        for role, (_, key, _, event_columns) in players.ROLES.items():
            new = key_of[role, tuple(e[c] for c in event_columns)]
            assert after[e.id][key] == (None if before[e.id][key] is None else new)
    for table, key, *_ in players.ROLES.values():
        assert {r[key] for r in wh.read(table).collect()} == {r.player_key for r in report if f"dim_{r.role}" == table}
    again = players.unify_players(wh)
    assert again.where("NOT own_key <=> player_key").isEmpty()
