"""Column-wise upserts from one aggregate equal applying the changes one by one."""

from hypothesis import given, settings, strategies as st

from shopflow.operators import dims

value = st.one_of(st.none(), st.sampled_from(["a", "b", "O'Neil", " x ", ""]))
image = st.dictionaries(st.sampled_from(["id", "name", "phone", "level"]), value, max_size=4)
change = st.tuples(st.sampled_from(["t1", "t2"]), st.sampled_from(["1", "2", "3"]), image)


def fold(changes):
    """Apply images in seq order: present keys overwrite (null clears), absent keys keep."""
    state = {}
    for table, key, img in changes:
        img = dict(img, id=key) if "id" not in img or img["id"] is not None else img
        pk = img.get("id")
        if pk is None:
            continue
        for col, val in img.items():
            state[(table, pk, col)] = val
    return state


@settings(max_examples=20, deadline=None)
@given(st.lists(change, min_size=1, max_size=25))
def test_upsert_equals_sequential_application(spark, changes):
    rows = []
    for seq, (table, key, img) in enumerate(changes, start=1):
        img = dict(img, id=key) if "id" not in img or img["id"] is not None else img
        rows.append((seq, table, img, "id"))
    df = spark.createDataFrame(rows, "seq bigint, sink_table string, image map<string,string>, primary_key string")
    got = {(r.sink_table, r.pk, r.column_name): r.value for r in dims.build_dims(df).collect()}
    assert got == fold(changes)
