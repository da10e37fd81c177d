import os

import numpy as np
import pytest

from claimwatch.llm.token_counts import count_tokens

END = 9


def write(folder, name, tokens, dtype):
    np.array(tokens, dtype).tofile(os.path.join(folder, name))


@pytest.mark.parametrize("dtype", ["<u2", ">u4"])
@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_that_cross_blocks(spark, scratch, dtype, block):
    chance = np.random.default_rng(block)
    files = {"a.bin": chance.integers(0, 10, 200), "b.bin": [END, END, 1, 2], "c.bin": [1] * 50, "d.bin": [1, END], "e.bin": []}
    expected = []
    for name, tokens in files.items():
        write(scratch, name, tokens, dtype)
        start = number = 0
        for place, token in enumerate([*tokens, None]):
            if token == END or token is None and place > start:
                expected.append((name, number, start, place - start))
                start, number = place + 1, number + 1
    rows = count_tokens(spark, scratch, END, dtype, block).collect()
    assert sorted((os.path.basename(r.file), *r[1:]) for r in rows) == expected


def test_damaged_file_fails(spark, scratch):
    with open(os.path.join(scratch, "a.bin"), "wb") as file:
        file.write(b"abc")
    with pytest.raises(Exception, match="ends inside a token"):
        count_tokens(spark, scratch, END).collect()
