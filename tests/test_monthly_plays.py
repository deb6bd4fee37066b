"""The plays table in monthly parts, against loading the same rows into a dictionary."""

import os
from collections import Counter
from pathlib import Path

from encore.plans import monthly
from encore.plans.common import current
from encore.sources.landing import read_table
from encore.tables import PLAYS


def test_loads_change_only_their_parts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    report = monthly.monthly_plays_table(spark, folder, str(tmp_path)).collect()
    got = {(r.load_month, r.year, r.month): tuple(r)[3:] for r in report}

    def order(row):
        return [(v is not None, v) if v is not None else (False, 0) for v in (row.stream_timestamp, row.extracted_at, *row[1:6])]

    def part(row):
        return (row.stream_timestamp.year, row.stream_timestamp.month) if row.stream_timestamp else (None, None)

    rows = read_table(spark, folder, "plays").select(*PLAYS.columns, "extracted_at").collect()
    table, want = {}, {}
    for month in sorted({r.extracted_at.date().replace(day=1) for r in rows}):
        before = dict(table)
        for r in (r for r in rows if r.extracted_at.date().replace(day=1) == month):
            table[r.stream_id] = max(table.get(r.stream_id, r), r, key=order)
        added, removed, replaced = Counter(), Counter(), Counter()
        for key, r in table.items():
            old = before.get(key)
            if old is None or part(old) != part(r):
                added[part(r)] += 1
                removed.update([part(old)] if old else [])
            elif old[:7] != r[:7]:
                replaced[part(r)] += 1
        after = Counter(map(part, table.values()))
        want |= {(month, *p): (added[p], removed[p], replaced[p], after[p]) for p in {*added, *removed, *replaced}}
    assert got == want and any(v[1] for v in want.values())

    stored = monthly.plays_by_month(spark, str(tmp_path), read_table(spark, folder, "plays"))
    now = current(spark, folder, "plays").drop("extracted_at")
    assert stored.read().select(*PLAYS.columns).exceptAll(now).isEmpty() and stored.read().count() == now.count()

    # A load that changes nothing writes nothing; one corrected play rewrites its month alone.
    files, held = set(Path(tmp_path).rglob("*")), stored.parts()
    last = current(spark, folder, "plays")
    assert monthly.load_plays(stored, last) == {} and set(Path(tmp_path).rglob("*")) == files
    one = last.where("stream_timestamp is not null").orderBy("stream_id").limit(1).selectExpr("* except (device_type)", "'corrected' as device_type")
    (changed,) = monthly.load_plays(stored, one)
    assert {p for p, where in stored.parts().items() if where != held[p]} == {changed}
