import random
from collections import defaultdict

from tessera.operators.cells import COLUMNS, apply_batch


def _one_by_one(store, changes):
    cells = defaultdict(dict)
    for *cell, version, value in set(store):
        cells[tuple(cell)][version] = value
    rank = {"put": 0, "increment": 1, "delete": 2}
    order = sorted((c for c in set(changes) if c[5] in rank), key=lambda c: (c[3], rank[c[5]], c[4] is not None, c[4] or ""))

    def whole(text):
        text = (text or "").strip(" ")
        return int(text) if text.lstrip("+-").isdigit() else None

    for row, family, qualifier, version, value, op in order:
        cell = cells[row, family, qualifier]
        newest = max(cell, default=None)
        if op == "put":
            cell[version] = value
        elif op == "delete" and cell:
            del cell[newest]
        elif op == "increment" and whole(value) is not None:
            cell[max(version, newest or version)] = str((whole(cell.get(newest)) or 0) + whole(value))
    limits = {"f1": 3, "f2": 3, "f3": 1}
    return {(*cell, v, kept[v]) for cell, kept in cells.items() for v in (
        sorted(kept, reverse=True)[:limits[cell[1]]] if cell[1] in limits else kept)}


def test_batch_equals_changes_applied_one_by_one(spark):
    rnd = random.Random(5)

    def cell():
        return rnd.choice("ab"), rnd.choice(["f1", "f3", "f9"]), rnd.choice("qr")

    store = list({(*cell(), v): None for v in range(1, 9) for _ in range(3)})
    store = [(*key, rnd.choice(["5", " 7", "x", None])) for key in store]
    changes = [(*cell(), rnd.randrange(12), rnd.choice(["3", "-2", "y", None]), rnd.choice(["put", "increment", "delete", "other"]))
               for _ in range(120)]
    schema = "row_key string, family string, qualifier string, version long, value string"
    got = apply_batch(spark.createDataFrame(store + store[:5], schema), spark.createDataFrame(changes + changes[:9], schema + ", op string"),
                      {"f1": 3, "f2": 3, "f3": 1})
    rows = [tuple(r) for r in got.select(*COLUMNS).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _one_by_one(store, changes)
