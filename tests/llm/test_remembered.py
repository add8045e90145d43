import os
from pathlib import Path

from tsforge.llm import remembered


def resident_mb():
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_freed_memory_between_blocks_in_use_goes_back():
    blocks = [b"x" * 4000 + bytes([i % 256]) for i in range(50_000)]
    full, last = resident_mb(), blocks[-1]
    del blocks
    remembered.give_back()
    assert last and full - resident_mb() > 150
