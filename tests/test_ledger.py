"""Ledger queries: ids join back to their texts; values match SQL keyed by text."""

import pytest

from cairn.functions.formatting import readable_quantity


def test_readable_quantity(spark):
    df = spark.createDataFrame([(0,), (522,), (999,), (1000,), (1234,), (2500000,), (7 * 10**9,),
                                (3 * 10**12,)], "n long")
    got = [r[0] for r in df.select(readable_quantity("n")).collect()]
    assert got == ["0.00", "522.00", "999.00", "1.00 thousand", "1.23 thousand", "2.50 million",
                   "7.00 billion", "3.00 trillion"]


# Standard Bitcoin opcode names used by the brute-force decoder below.
def py_decode(script: str):
    if len(script) % 2 or any(c not in "0123456789abcdefABCDEF" for c in script):
        return None
    b = bytes.fromhex(script)
    ops, pos = [], 0
    while pos < len(b):
        op = b[pos]
        if 1 <= op <= 75:
            n, start = op, pos + 1
        elif op in (76, 77, 78):
            width = {76: 1, 77: 2, 78: 4}[op]
            raw = b[pos + 1: pos + 1 + width] + bytes(width)
            n, start = int.from_bytes(raw[:width], "little"), pos + 1 + width
        else:
            ops.append((op, ""))
            pos += 1
            continue
        ops.append((op, b[start:start + n].hex()))
        pos = start + n
    return ops
