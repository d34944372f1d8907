"""Contradictions in the change log against a replay in plain Python, over whole tables and made-up changes."""

import datetime as dt

import pytest

from shoplens.operators import replica
from shoplens.sources.tables import read_binlog
from tests.conftest import data_dir


def replayed(entries) -> set:
    """Applies the entries one by one and compares each with what is stored."""
    tables, known, found = {}, set(), set()
    for entry in sorted({e.seq: e for e in entries}.values(), key=lambda e: e.seq):
        for pos, row in enumerate(entry.rows):
            before, after = ({c.name: c.value for c in image or []} for image in (row.before, row.after))
            old, new = (entry.table_name, before.get("id")), (entry.table_name, after.get("id"))
            judged = new if entry.op == "INSERT" else old
            if judged[1] is not None and judged in known:
                stored = tables.get(judged)
                differing = () if stored is None or entry.op == "INSERT" else tuple(
                    sorted(n for n in stored.keys() | before.keys() if stored.get(n, 0) != before.get(n, 0))
                )
                kind = "exists" if stored is not None else ""
                if entry.op != "INSERT":
                    kind = "gone" if stored is None else "differs" if differing else ""
                if kind:
                    found.add((entry.seq, pos, *judged, kind, differing))
            if entry.op == "DELETE":
                tables.pop(old, None)
            elif new[1] is not None:
                if entry.op == "UPDATE" and old != new:
                    tables.pop(old, None)
                tables[new] = after
                known.add(new)
    return found


def audited(log) -> list:
    return [(r.seq, r.pos, r.table_name, r.id, r.kind, tuple(r.differing)) for r in replica.contradictions(replica.changed_rows(log)).collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contradictions_equal_a_replay(spark, folder):
    log = read_binlog(spark, data_dir(folder))
    entries = log.where("entry_type = 'ROWDATA' AND db_name = 'shop' AND op IN ('INSERT', 'UPDATE', 'DELETE')").collect()
    found = audited(log)
    assert len(found) == len(set(found)) and set(found) == replayed(entries)


def test_each_kind_of_contradiction(spark):
    image = lambda **columns: [(name, value) for name, value in columns.items()]
    changes = [
        ("UPDATE", image(id="9", a="x"), image(id="9", a="y")),
        ("INSERT", None, image(id="1", a="x", b=None)),
        ("INSERT", None, image(id="1", a="y", b=None)),
        ("UPDATE", image(id="1", a="x", c="z"), image(id="2", a="x")),
        ("DELETE", image(id="1", a="x"), None),
        ("UPDATE", image(id="2", a="x"), image(id=None, a="x")),
        ("DELETE", image(id="2", a="x"), None),
        ("DELETE", image(id="7", a="x"), None),
        ("UPDATE", image(id="7", a="x"), image(id="7", a="x")),
        ("INSERT", None, image(id="2", a="x")),
    ]
    columns = "array<struct<name:string,value:string>>"
    rows = [(i, dt.datetime(2026, 3, 1), "ROWDATA", "shop", "t", op, [(before, after)]) for i, (op, before, after) in enumerate(changes)]
    schema = f"seq long, executed_at timestamp, entry_type string, db_name string, table_name string, op string, rows array<struct<before:{columns},after:{columns}>>"
    log = spark.createDataFrame(rows + rows[:4], schema)
    found = audited(log)
    assert sorted(found) == sorted(replayed(log.collect())) == [
        (2, 0, "t", "1", "exists", ()),
        (3, 0, "t", "1", "differs", ("a", "b", "c")),
        (4, 0, "t", "1", "gone", ()),
    ]
    assert audited(log.limit(0)) == []
