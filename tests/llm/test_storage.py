import pyarrow as pa

from matchmart.llm.storage import in_parts


def test_parts_hold_all_rows_in_order():
    batches = [pa.record_batch({"n": list(range(at, at + size))}) for at, size in ((0, 1200), (1200, 0), (1200, 3))]
    parts = list(in_parts(iter(batches), 500))
    assert [part.num_rows for part in parts] == [500, 500, 200, 3]
    assert [n for part in parts for n in part.column("n").to_pylist()] == list(range(1203))
