import random

import numpy as np
import pytest

from pitchyard.llm.token_files import document_tokens


@pytest.mark.parametrize(("id_type", "block_bytes"), [("<u2", 8), ("<u4", 64), ("<u2", 8 << 20)])
def test_every_document_across_blocks(spark, scratch_dir, id_type, block_bytes):
    rng = random.Random(block_bytes)
    files = {"a.bin": [rng.choice([0, 1, 3, 40]) for _ in range(50)], "b.bin": [200], "c.bin": [0, 0, 0], "d.bin": [5, 7], "empty.bin": []}
    for name, sizes in files.items():
        ids = [i for n in sizes for i in [*rng.choices(range(9), k=n), 9]]
        np.array(ids[:-1] if name == "d.bin" else ids, id_type).tofile(f"{scratch_dir}/{name}")
    got = sorted((r.file.rsplit("/", 1)[1], r.document, r.start, r.n_tokens) for r in document_tokens(spark, scratch_dir, 9, id_type, block_bytes).collect())
    assert got == [(name, k, sum(sizes[:k]) + k, n) for name, sizes in files.items() for k, n in enumerate(sizes)]


def test_a_broken_file_is_named(spark, scratch_dir):
    with open(f"{scratch_dir}/broken.bin", "wb") as file:
        file.write(b"123")
    with pytest.raises(Exception, match="broken.bin has 3 bytes"):
        document_tokens(spark, scratch_dir, 9).collect()
