"""Product records kept up to date by feed files (made up for the test)."""

import json

from tidewater.plans import catalog


def test_new_files_update_stored_products(spark, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()

    def arrive(name, timestamp, *products):
        (feed / name).write_text(json.dumps({"timestamp": timestamp, "products": products}))

    def current():
        return {r.sku: (r.name, r.file_name, r.categories, r.attributes) for r in catalog.current_products(spark, str(feed), out).collect()}

    colour = [{"colour": ["red", None]}, {"size": []}, {"colour": ["blue"]}]
    arrive("b.json", "2020-02-01", {"sku": "1", "name": "old", "attributes": colour, "categories": [{"id": "7"}, {"name": "no id"}]}, {"sku": None, "name": "x"})
    arrive("c.json", None, {"sku": "2", "name": "undated"}, {"sku": "1", "name": "undated"})
    first = ("old", "b.json", ["7", None], {"colour": ["red", None, "blue"], "size": []})
    assert current() == {"1": first, "2": ("undated", "c.json", [], {})}
    (feed / "b.json").unlink()  # a loaded file is not needed again
    arrive("a.json", "Jan 5, 2020", {"sku": "1", "name": "late"}, {"sku": "3", "name": "twice"}, {"sku": "3", "name": "last"})
    assert current() == {"1": first, "2": ("undated", "c.json", [], {}), "3": ("last", "a.json", [], {})}
    arrive("d.json", "3/1/2020 1:00:00 PM", {"sku": "1", "name": None})
    assert current()["1"] == (None, "d.json", [], {})
