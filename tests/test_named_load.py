"""Loading rows whose parents are given by name; all rows are invented for the tests."""

from __future__ import annotations

import pytest

from shopwindow.plans.named_load import NamedTable, load_by_names
from shopwindow.sources.store import TableStore

MUSEUM = {  # three levels, with names that contain their parent's name
    "item": NamedTable("item_key", ["label"], {"room": ("room", ["in_room", "in_wing"]), "donor": ("donor", ["given_by"])}),
    "room": NamedTable("room_key", ["number", "wing"], {"wing": ("wing", ["wing"])}),
    "wing": NamedTable("wing_key", ["name"]),
    "donor": NamedTable("donor_key", ["name"]),
}


def _load(spark, store, items):
    wings = spark.createDataFrame([("North",), ("South",), ("Twin",), ("Twin",)], "name string")
    rooms = spark.createDataFrame([(1, "North", 30), (1, "South", 40), (2, "South", 50), (2, "South", 60), (3, "Twin", 70), (4, "West", 80),
                                   (None, "North", 90)], "number int, wing string, area int")
    donors = spark.createDataFrame([("Ada",), ("ada",), (None,)], "name string")
    exports = {"wing": wings, "room": rooms, "donor": donors, "item": spark.createDataFrame(items, "label string, in_room int, in_wing string, given_by string")}
    return {r.label: r for r in load_by_names(spark, exports, MUSEUM, "item", store).collect()}


def test_composite_and_chained_names(spark, scratch):
    store = TableStore(spark, scratch)
    got = _load(spark, store, [("vase", 1, "North", "Ada"), ("bowl", 1, "South", "Ada"), ("coin", 1, "South", "ada"), ("ring", 2, "South", "Ada"),
                               ("mask", 3, "Twin", "Ada"), ("drum", 4, "West", "Ada"), ("harp", None, "North", "Ada"), ("lute", 1, "North", None),
                               ("bell", 2, "South", "nobody")])
    assert {k: (r.room_matches, r.donor_matches, r.status) for k, r in got.items()} == {
        "vase": (1, 1, "loaded"), "bowl": (1, 1, "loaded"), "coin": (1, 1, "loaded"), "ring": (2, 1, "ambiguous"), "mask": (0, 1, "unknown"),
        "drum": (0, 1, "unknown"), "harp": (0, 1, "unknown"), "lute": (1, 0, "unknown"), "bell": (2, 0, "unknown")}
    assert got["bowl"].room_key == got["coin"].room_key != got["vase"].room_key
    assert got["vase"].donor_key == got["bowl"].donor_key != got["coin"].donor_key
    assert all((r.room_key is None) == (r.donor_key is None) == (r.status != "loaded") for r in got.values())
    rooms = {(r.number, r.area): r.wing_key for r in store.read("room").collect()}
    wings = {r.wing_key: r.name for r in store.read("wing").collect()}
    assert {k: wings[v] for k, v in rooms.items()} == {(1, 30): "North", (None, 90): "North", (1, 40): "South", (2, 50): "South", (2, 60): "South"}
    assert {(r.number, r.status) for r in store.read("room_quarantine").collect()} == {(3, "ambiguous"), (4, "unknown")}
    assert sorted(r.item_key for r in store.read("item").collect()) == [1, 2, 3]
    assert set(store.read("item").columns) == {"label", "item_key", "room_key", "donor_key"}


def test_no_rows_and_circular_references(spark, scratch):
    assert _load(spark, TableStore(spark, scratch), []) == {}
    circle = {"a": NamedTable("a_key", ["x"], {"b": ("b", ["y"])}), "b": NamedTable("b_key", ["x"], {"a": ("a", ["y"])})}
    with pytest.raises(ValueError):
        load_by_names(spark, {}, circle, "a", TableStore(spark, scratch))
