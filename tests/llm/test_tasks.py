"""Test that Python workers release unused memory from their memory pools."""

import pyarrow as pa

from doorstep.llm import tasks


def test_releases_unused_memory_at_task_boundaries_and_after_each_batch(
    spark, monkeypatch
):
    events = []
    udf_funcs = []
    original_arrow_udf = tasks.F.arrow_udf

    class FakeMemoryPool:
        def __init__(self, name):
            self.name = name

        def release_unused(self):
            events.append(self.name)

    def spy_arrow_udf(return_type):
        def decorator(func):
            udf_funcs.append(func)
            return original_arrow_udf(return_type)(func)

        return decorator

    monkeypatch.setattr(tasks.F, "arrow_udf", spy_arrow_udf)
    monkeypatch.setattr(pa, "default_memory_pool", lambda: FakeMemoryPool("arrow"))
    monkeypatch.setattr(pa, "system_memory_pool", lambda: FakeMemoryPool("system"))
    tasks.map_texts(spark, lambda texts: pa.array(map(len, texts)), "bigint")
    for lengths in udf_funcs[0](iter([pa.array(["one", "three"]), pa.array([""])])):
        events.append(lengths.to_pylist())
    assert events == [
        "arrow",
        "system",
        [3, 5],
        "arrow",
        [0],
        "arrow",
        "arrow",
        "system",
    ]
