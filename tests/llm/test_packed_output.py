import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from pitchyard.llm import packed_output
from pitchyard.llm.tokens import TextEncoder, word_tokenizer


def test_tree_finds_the_least_space_that_suffices():
    rng = random.Random(4)
    for largest in (1, 7, 8, 100):
        tree, free = packed_output.Capacities(largest), []
        for _ in range(200):
            if free and rng.random() < 0.5:
                tree.add(free.pop(rng.randrange(len(free))), -1)
            else:
                free.append(rng.randint(0, largest))
                tree.add(free[-1], 1)
            size = rng.randint(0, largest)
            assert tree.least(size) == min((f for f in free if f >= size), default=None)


def test_documents_come_back_whole(spark, scratch_dir, monkeypatch):
    rng = random.Random(8)
    texts = [None, "", "word " * 500, *(" ".join(rng.choices(["one", "größer", "$$$", "12"], k=rng.randrange(12))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(2)
    rows = packed_output.write_packed(docs, f"{scratch_dir}/packed", word_tokenizer(), length=64).collect()
    pieces, used = [], 0
    for r in rows:
        ids, positions, ends = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2"), r.cumulative_lengths
        assert len(ids) == len(positions) == 64 and not ids[ends[-1] :].any()
        used += ends[-1]
        for segment, a, b in zip(r.segments, ends, ends[1:], strict=False):
            assert (positions[a:b] == np.arange(b - a)).all()
            pieces.append((segment.doc_id, segment.start, ids[a:b].tobytes()))
    whole = {}
    for doc_id, start, ids in sorted(pieces):
        assert len(whole.get(doc_id, b"")) == 2 * start
        whole[doc_id] = whole.get(doc_id, b"") + ids
    encode = TextEncoder(word_tokenizer(), "<u2").encode
    assert whole == {i: encode(t) + b"\1\0" for i, t in enumerate(texts)}
    assert len(rows) <= used / 64 + 3 and len({r.sequence_id for r in rows}) == len(rows)


def test_empty_table_and_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string").coalesce(1)
    assert packed_output.packed_rows(docs.limit(0), word_tokenizer()).count() == 0
    assert sorted(str(s.doc_id) for s in packed_output.packed_rows(docs, word_tokenizer()).first().segments) == ["1", "1", "None"]


def test_rows_come_out_while_documents_are_read(spark, monkeypatch):
    """Documents that leave a quarter of each row free are written as they come, not kept for better company."""
    read = []
    monkeypatch.setattr(packed_output, "LOT_TOKENS", 64 * 100)
    monkeypatch.setattr(packed_output, "in_tasks", lambda rows, function, schema: function)
    monkeypatch.setattr(packed_output.TaskContext, "get", classmethod(lambda cls: SimpleNamespace(partitionId=lambda: 0)))
    packed = packed_output.packed_rows(spark.createDataFrame([], "doc_id long, text string"), word_tokenizer(), length=64)

    def batches():
        for i in range(50):
            read.append(i)
            yield pa.record_batch([pa.array(range(20)), pa.array(["word " * 47] * 20)], names=["doc_id", "text"])

    rows = packed(batches())
    first = next(rows)
    assert len(read) <= 8 and len(first) > 100
    assert len(first) + sum(len(r) for r in rows) == 1000
